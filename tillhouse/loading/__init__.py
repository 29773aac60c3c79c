"""Initial database loads from a Parquet extract or CSV files, and subsequent re-imports."""
