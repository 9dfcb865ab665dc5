"""Readers: Parquet tables, stored HTML pages, CSV and text files."""
