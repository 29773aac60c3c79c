"""Readers and writers for Parquet extracts, CSV folders and versioned output folders."""
