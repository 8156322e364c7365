"""Readers and writers for CSV and text files, Parquet directories and catalog tables."""
