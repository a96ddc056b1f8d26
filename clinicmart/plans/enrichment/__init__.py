"""Enrichment of the raw booking log with clinic, treatment, price, channel and synthetic identity."""
