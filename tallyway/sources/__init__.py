"""Readers and writers for raw input files, Parquet archives and catalog tables."""
