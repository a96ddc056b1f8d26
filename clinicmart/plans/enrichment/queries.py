"""Queries that run enrichment and its reports on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from clinicmart.functions.bands import age_segment, channel_segment
from clinicmart.functions.cleaning import is_attended
from clinicmart.plans.enrichment import assignments, catalogs, enrich, reports
from clinicmart.runtime.scratch import scratch_folder
from clinicmart.schemas import ROW_ORDER
from clinicmart.sources.tables import find_tables, read_table, read_tables


def enrich_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the raw log, write it to a scratch folder and read it back."""
    raw_path, *_ = find_tables(
        spark, data_dir, ("appointments_raw", *catalogs.CATALOG_TABLES)
    )
    input_catalogs = catalogs.read_catalogs(spark, data_dir)
    result = enrich.run_enrichment(
        spark, raw_path, scratch_folder(spark, "enriched"), catalogs=input_catalogs
    )
    return result.tables["appointments_enriched"]


def stable_weighted_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's hash bucket and clinic slot."""
    return assignments.assign_patient_slots(
        read_table(spark, data_dir, "appointments_raw")
    )


def assign_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign a treatment to each raw appointment by age segment."""
    assigned_df = assignments.with_treatment(
        *read_tables(spark, data_dir, "appointments_raw", "choice_weights")
    )
    return assigned_df.select(
        ROW_ORDER, age_segment().alias("age_segment"), "treatment_id"
    )


def assign_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign an acquisition channel to each raw appointment by marketing segment."""
    assigned_df = assignments.with_channel(
        *read_tables(spark, data_dir, "appointments_raw", "choice_weights")
    )
    return assigned_df.select(
        ROW_ORDER, channel_segment().alias("channel_segment"), "acquisition_channel"
    )


def assign_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign a satisfaction score to each attended raw appointment."""
    return read_table(spark, data_dir, "appointments_raw").select(
        ROW_ORDER,
        is_attended().alias("attended"),
        assignments.satisfaction_score().alias("satisfaction_score"),
    )


def price_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each appointment from the treatment catalog."""
    return assignments.price_appointments(
        *read_tables(spark, data_dir, "appointments", "treatments")
    )


def pseudonymize_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a deterministic synthetic name and email address for each patient."""
    return assignments.pseudonymize(
        *read_tables(spark, data_dir, "appointments_raw", "choice_weights")
    )


def observed_choice_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive enrichment sampling weights from the appointment log."""
    return catalogs.compute_observed_weights(
        read_table(spark, data_dir, "appointments")
    )


def enrichment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched log's key data quality metrics as a single row."""
    return reports.summarize_log(read_table(spark, data_dir, "appointments"))


def attended_revenue_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clinic's attended revenue and first recorded tier."""
    return reports.attended_revenue(read_table(spark, data_dir, "appointments"))


def category_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appointments per treatment category and per acquisition channel, ranked by descending count."""
    return reports.summarize_label_distribution(
        read_table(spark, data_dir, "appointments")
    )
