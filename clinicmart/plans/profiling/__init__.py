"""Data profiling for any table: preview, column types, missing value counts and summary statistics."""
