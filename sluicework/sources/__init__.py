"""Readers and writers: Parquet tables, the catalog, CSV files, databases and web endpoints."""
