"""Readers and writers: Parquet tables, raw CSV extracts, JDBC."""
