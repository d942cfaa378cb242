"""Readers for text files, CSV files and the service's Parquet tables."""
