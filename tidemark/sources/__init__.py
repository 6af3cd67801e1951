"""Readers and writers: Parquet tables, staged files and usage CSVs."""
