"""Clinic operations reports: revenue, pricing, attendance and chair utilization."""
