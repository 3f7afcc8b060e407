"""Parquet sinks that support overwrite, append and upsert."""
