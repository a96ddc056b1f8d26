"""Readers and writers for CSV and Parquet tables, landing files and persisted state."""
