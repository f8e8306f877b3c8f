"""Data sources and storage: CSV exports, Parquet directories and the warehouse."""
