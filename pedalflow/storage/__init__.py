"""Persistence for tables and intermediate results, as Parquet directories on shared storage."""
