"""Readers and writers for Parquet, CSV and SQL text."""
