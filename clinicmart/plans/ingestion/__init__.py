"""Ingestion of CSV exports from a landing zone."""
