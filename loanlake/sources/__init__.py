"""Readers for the raw inputs: Parquet tables, header CSV files and JSON records."""
