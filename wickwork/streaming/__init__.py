"""Structured Streaming jobs.

Each job stores its output and checkpoint under one folder and resumes from it with exactly-once
semantics. ``start`` takes the input streams and ``every``, a trigger interval such as
``"10 seconds"``. If no interval is given, the job processes all available data and stops.

Jobs with bounded lateness use Spark's state store and evict state with a watermark. For jobs that
accept arbitrarily late trades, that state would grow without bound, so they keep it in a
partitioned table and each micro-batch reads only the affected date partitions.
"""
