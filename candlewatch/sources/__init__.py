"""Readers and writers: the parquet tables, current bars, CSV exports and CSV datasets."""
