"""Queries that build the registry tables and reports from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from clinicmart.periods import LAST_DAY, RETENTION_CUTOFF
from clinicmart.plans.registry import (
    erasure,
    identities,
    keys,
    recalls,
    reports,
    sampling,
    schedules,
    visits,
)
from clinicmart.runtime.scratch import scratch_folder
from clinicmart.sources.tables import read_table, read_tables


def visit_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with visits per patient, revenue, months covered and funnel conversion rates."""
    return reports.summarize_network(
        *read_tables(spark, data_dir, "patients", "visits", "marketing_funnel")
    )


def network_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per clinic and registered patients per acquisition channel."""
    return reports.break_down_network(
        *read_tables(spark, data_dir, "visits", "patients")
    )


def category_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the treatments in each category with their visit counts."""
    return reports.list_category_members(
        *read_tables(spark, data_dir, "treatments", "visits")
    )


def patient_sequential_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to all patients, ordered by first visit."""
    return keys.assign_patient_keys(read_table(spark, data_dir, "patients"))


def visit_sequential_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to all visits, each with a foreign key to its patient."""
    return keys.assign_visit_keys(*read_tables(spark, data_dir, "visits", "patients"))


def visit_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every visit with its clinic, treatment and patient attributes."""
    return visits.denormalize_visits(
        *read_tables(spark, data_dir, "visits", "clinics", "treatments", "patients")
    )


def expand_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each care plan into one row per planned visit."""
    return schedules.expand_planned_visits(
        read_table(spark, data_dir, "care_plans"), LAST_DAY
    )


def care_plan_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adherence rate and first missed visit date for each care plan."""
    return schedules.compute_plan_adherence(
        *read_tables(spark, data_dir, "care_plans", "visits"), LAST_DAY
    )


def resolve_patient_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve registrations to unique persons by matching addresses and names."""
    return identities.resolve_persons(read_table(spark, data_dir, "patients"))


def fuzzy_patient_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of registrations whose names differ by at most one typo."""
    return identities.find_likely_duplicates(read_table(spark, data_dir, "patients"))


def stratified_patient_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a deterministic 10% sample of patients, stratified by clinic and channel."""
    return sampling.flag_stratified_sample(read_table(spark, data_dir, "patients"))


def patient_recall_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each clinic's call list of patients overdue for a repeat treatment to a scratch directory."""
    tables = read_tables(spark, data_dir, "visits", "patients")
    return recalls.write_call_lists(*tables, LAST_DAY, scratch_folder(spark, "recalls"))


def erase_lapsed_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the registry, visits and plans to scratch storage without lapsed patients and list the remaining records."""
    return erasure.list_records(
        erasure.run_erasure(
            spark, data_dir, scratch_folder(spark, "erased"), RETENTION_CUTOFF
        )
    )
