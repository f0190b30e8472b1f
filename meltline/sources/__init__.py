"""Readers and writers: Parquet tables, CSV exports, relational queries and the prediction file."""
