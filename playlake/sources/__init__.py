"""Readers and writers for the raw JSON zone, Parquet tables, the SQL catalog and scratch space."""
