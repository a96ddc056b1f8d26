"""Queries that build the marts and their reports from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from clinicmart.periods import AS_OF
from clinicmart.plans.enrichment.catalogs import read_catalogs
from clinicmart.plans.marts import (
    cohorts,
    dimensions,
    fact,
    from_exports,
    from_raw_log,
    funnel,
    reports,
    rfm,
    star_schema,
)
from clinicmart.runtime.scratch import scratch_folder
from clinicmart.sources.landing import Delivery
from clinicmart.sources.outputs import write_table
from clinicmart.sources.tables import read_table, read_tables

PATIENT_SUMMARY = (
    "patient_id gender age clinic_id first_visit_date last_visit_date total_appointments attended_visits "
    "lifetime_revenue recency_days r_score f_score m_score ltv_tier"
).split()


def fact_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned appointment fact table."""
    return fact.build_fact_appointments(
        *read_tables(spark, data_dir, "appointments", "clinics")
    )


def dim_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient dimension with totals, RFM scores and value tier."""
    return dimensions.build_dim_patients(read_table(spark, data_dir, "appointments"))


def dim_clinics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clinic dimension, sorted with premium clinics first."""
    return dimensions.build_dim_clinics(read_table(spark, data_dir, "clinics"), AS_OF)


def dim_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full treatment catalog to a scratch folder and read it back as the treatment dimension."""
    return write_table(
        read_table(spark, data_dir, "treatments"),
        scratch_folder(spark, "marts"),
        "dim_treatments",
    )


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's RFM scores and value tier using exact quartiles."""
    return rfm.segment_patients(read_table(spark, data_dir, "appointments"))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RFM scores using approximate quartiles. Tied values receive the same score."""
    appointments = read_table(spark, data_dir, "appointments")
    return rfm.segment_patients(appointments, rfm.approximate_quartiles).drop(
        "rfm_score"
    )


def monthly_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leads, new patients, attendance and revenue per month, clinic and channel."""
    return funnel.build_monthly_funnel(read_table(spark, data_dir, "appointments"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active patients and retention rate per cohort and activity month."""
    return cohorts.build_cohort_retention(read_table(spark, data_dir, "appointments"))


def cohort_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-year retention with one row per cohort and one column per month."""
    return cohorts.build_cohort_heatmap(read_table(spark, data_dir, "appointments"))


def mart_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the star schema's KPIs as a single row."""
    appointments = read_table(spark, data_dir, "appointments")
    return reports.summarize_marts(
        fact.clean_appointments(appointments),
        rfm.segment_patients(appointments),
        funnel.build_monthly_funnel(appointments),
    )


def ltv_tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients per value tier, largest tier first."""
    return reports.count_tiers(rfm_segments(spark, data_dir))


def revenue_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all clinics by revenue."""
    return reports.rank_clinics_by_revenue(read_table(spark, data_dir, "appointments"))


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six reporting tables to a scratch folder and return a manifest of their sizes."""
    return star_schema.run_mart_build(
        spark, data_dir, scratch_folder(spark, "marts"), AS_OF
    ).reports["manifest"]


def raw_log_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts from the raw log in a scratch folder and return funnel totals per month and clinic."""
    return from_raw_log.run_raw_log_to_marts(
        spark, data_dir, scratch_folder(spark, "raw-to-marts"), as_of=AS_OF
    )


def exports_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts from the raw exports in a scratch folder and return patients with first-record lineage."""
    delivery = Delivery.from_bodies(
        read_table(spark, data_dir, "export_files").where("folder = 'raw'")
    )
    folder = scratch_folder(spark, "exports-to-marts")
    tables = from_exports.build_from_exports(
        delivery, read_catalogs(spark, data_dir), folder, as_of=AS_OF
    ).tables
    patients = tables["dim_patients"].select(PATIENT_SUMMARY)
    return from_exports.with_first_record(patients, tables["appointments_enriched"])
