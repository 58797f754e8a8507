"""Readers and writers for Parquet folders, yearly tables, CSV files and SQL databases."""
