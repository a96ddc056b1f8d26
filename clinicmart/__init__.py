"""Appointment, patient and marketing analytics for a chain of treatment clinics, on PySpark."""

__version__ = "0.1.0"
