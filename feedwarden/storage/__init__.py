"""Utilities for storing intermediate results and updating Parquet tables."""
