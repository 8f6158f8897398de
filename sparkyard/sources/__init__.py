"""Readers: raw Parquet tables, landed CSV lines, quote payloads, CSV files."""
