"""Query entry points that run data quality checks on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from clinicmart.plans.marts.dimensions import build_dim_patients
from clinicmart.plans.marts.fact import build_fact_appointments
from clinicmart.plans.marts.funnel import build_monthly_funnel
from clinicmart.plans.quality import (
    audits,
    distortions,
    monitoring,
    reconciliation,
    validation,
)
from clinicmart.runtime.scratch import scratch_folder
from clinicmart.sources.tables import read_table, read_tables


def validate_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the log into clean and quarantined rows in a scratch folder, and return all rule violations."""
    result = validation.validate(
        read_table(spark, data_dir, "appointments"), scratch_folder(spark, "validation")
    )
    return validation.explode_rule_violations(result.tables["quarantine"])


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with no matching dimension row for each foreign key."""
    tables = read_tables(spark, data_dir, *audits.AUDITED_TABLES)
    return audits.audit_foreign_keys(
        dict(zip(audits.AUDITED_TABLES, tables, strict=True))
    )


def first_visit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients with an incorrect first-visit flag, which would distort funnels and cohorts."""
    return audits.audit_first_visits(read_table(spark, data_dir, "appointments"))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that differ from the most common spelling only in case or whitespace."""
    return distortions.find_label_variants(read_table(spark, data_dir, "appointments"))


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clinic and treatment attributes in the log that do not match the catalogues."""
    return distortions.find_stale_attributes(
        *read_tables(spark, data_dir, "appointments", "clinics", "treatments")
    )


def repeat_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate and corrected rows inflate monthly row counts and revenue."""
    return distortions.measure_double_counting(
        read_table(spark, data_dir, "appointments")
    )


def reconcile_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the totals of the fact table, patient dimension and funnel against the log."""
    log, clinics = read_tables(spark, data_dir, "appointments", "clinics")
    return reconciliation.reconcile(
        log,
        build_fact_appointments(log, clinics),
        build_dim_patients(log),
        build_monthly_funnel(log),
    )


def monitor_nightly_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each load's volume, null rate, unseen values and drift, using a four-week same-weekday baseline."""
    return monitoring.compare_loads(read_table(spark, data_dir, "appointments"))
