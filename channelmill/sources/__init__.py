"""Data sources and sinks: landed files, Parquet tables, JSON exports and SQL databases."""
