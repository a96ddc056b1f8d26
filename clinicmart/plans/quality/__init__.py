"""Data quality checks for the input tables and the marts built from them."""
