"""Column expressions for timestamps, prices and text fields.

Each function takes a column name, or any SQL expression, and returns a ``Column`` composed of
Spark's built-in functions.
"""
