"""Clinic report queries that read from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from clinicmart.plans.clinics import (
    attendance,
    benchmarks,
    capacity,
    pace,
    prices,
    revenue,
)
from clinicmart.sources.tables import read_table, read_tables


def revenue_to_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clinic's monthly revenue-to-rent ratio and revenue per chair."""
    return revenue.rent_coverage(
        *read_tables(spark, data_dir, "appointments", "clinics")
    )


def revenue_time_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with prior-month, prior-year and year-to-date figures."""
    return revenue.compare_monthly_revenue(read_table(spark, data_dir, "appointments"))


def top_treatments_per_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three treatments by revenue per clinic and quarter."""
    return revenue.rank_top_treatments(read_table(spark, data_dir, "visits"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits billed far from the median price for their clinic and treatment."""
    return prices.find_billing_outliers(read_table(spark, data_dir, "visits"))


def clinic_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each clinic against its tier on attendance, repeat patients, median bill and revenue."""
    return benchmarks.benchmark_clinics(
        *read_tables(spark, data_dir, "appointments", "clinics")
    )


def daily_chair_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booked minutes and peak concurrent appointments per clinic and day."""
    return capacity.compute_chair_utilization(
        *read_tables(spark, data_dir, "appointments", "treatments", "clinics")
    )


def no_show_by_lead_and_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return no-show risk by booking lead time and age band, with all subtotals."""
    return attendance.no_show_rates(read_table(spark, data_dir, "appointments"))


def reminder_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the no-shows prevented by each clinic's reminders, controlling for lead time and age band."""
    return attendance.estimate_reminder_effect(
        read_table(spark, data_dir, "appointments")
    )


def rolling_clinic_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clinic's trailing 28-day appointments, no-show rate, revenue and distinct patients."""
    return attendance.trailing_activity(read_table(spark, data_dir, "appointments"))


def booking_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clinic's bookings for the next four weeks as of every Monday, compared with the prior year."""
    return pace.compute_booking_pace(
        *read_tables(spark, data_dir, "appointments", "treatments")
    )
