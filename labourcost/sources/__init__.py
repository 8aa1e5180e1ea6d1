"""Readers: staged Parquet tables, raw CSV export files and JDBC tables."""
