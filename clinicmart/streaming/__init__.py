"""Structured Streaming jobs over Parquet file sources.

Rows can arrive arbitrarily late and must not be dropped, so no job sets a watermark. Each job stores
its checkpoint alongside its output and resumes from it without losing or duplicating rows.
"""
