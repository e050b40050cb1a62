"""Readers and writers for CSV files, catalog tables and versioned Parquet directories."""
