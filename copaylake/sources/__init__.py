"""Table storage: CSV landing folders, Parquet folders, catalog schemas and merged tables."""
