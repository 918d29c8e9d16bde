"""Batch jobs that write candle files, stored tables and quarantined records."""
