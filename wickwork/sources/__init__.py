"""I/O for trade files, candle files, Parquet tables and shared scratch space."""
