"""Patient behaviour reports built from a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from clinicmart.periods import LAST_DAY, LAST_YEAR_START
from clinicmart.plans.patients import history, retention, treatments, value
from clinicmart.sources.tables import read_table, read_tables


def patient_clinic_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's clinic history with validity periods."""
    return history.build_clinic_history(read_table(spark, data_dir, "appointments"))


def no_show_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every no-show with the patient's next attended appointment."""
    return history.find_returns_after_no_shows(
        read_table(spark, data_dir, "appointments")
    )


def patient_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all patients by lifetime revenue, with a running total."""
    return value.rank_by_revenue(read_table(spark, data_dir, "visits"))


def cohort_value_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue per registered patient for every monthly cohort and channel."""
    return value.compute_ltv_curves(
        *read_tables(spark, data_dir, "patients", "visits"), LAST_DAY
    )


def rfm_tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize patient migration between value tiers during the last year."""
    return value.tier_migration(
        read_table(spark, data_dir, "appointments"), LAST_YEAR_START
    )


def monthly_patient_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed patients per clinic and month."""
    return retention.patient_flow(read_table(spark, data_dir, "visits"))


def return_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a time-to-return survival curve for each channel's patients."""
    return retention.compute_survival_curves(
        *read_tables(spark, data_dir, "patients", "visits"), LAST_DAY
    )


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transitions between treatment categories and the days between visits."""
    return treatments.summarize_category_transitions(
        *read_tables(spark, data_dir, "visits", "treatments")
    )


def long_run_treatment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each clinic's long-run treatment mix (stationary distribution)."""
    return treatments.compute_stationary_distribution(
        *read_tables(spark, data_dir, "visits", "treatments")
    )


def treatment_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of treatments taken by the same patient."""
    return treatments.find_frequent_itemsets(read_table(spark, data_dir, "visits"))
