"""Readers for case data: Parquet tables, CSV directories and streaming feeds."""
