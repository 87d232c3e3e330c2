"""Data I/O: schemas, Parquet and CSV tables, and incrementally updated tables."""
