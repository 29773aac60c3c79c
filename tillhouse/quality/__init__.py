"""Read-only data quality checks that find invalid rows in import files and stored tables."""
