"""Readers and writers: Parquet tables, line-based text formats and versioned stores."""
