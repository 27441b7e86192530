"""Data I/O: declared schemas, Parquet and CSV inputs, streaming feeds and stored tables."""
