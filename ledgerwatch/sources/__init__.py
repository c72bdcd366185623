"""Readers and writers for Parquet tables, CSV files, uploads and incremental batch tables."""
