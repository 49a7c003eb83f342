"""Readers and writers for Parquet tables, directory exports and SQL databases."""
