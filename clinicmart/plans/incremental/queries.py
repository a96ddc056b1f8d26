"""Queries that run the incremental jobs on a stored log split into loads. Each uses a new store in a scratch folder."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clinicmart.periods import LOAD_CUTS
from clinicmart.plans.incremental import (
    active_patients,
    appointments,
    funnel,
    loads,
    patients,
)
from clinicmart.runtime.scratch import scratch_folder
from clinicmart.sources.outputs import write_table
from clinicmart.sources.store import TableStore
from clinicmart.sources.tables import read_table

VERSIONED_COLUMNS = (
    "row_ord",
    "patient_id",
    "clinic_id",
    "appointment_day",
    "no_show",
    "revenue_usd",
    "loaded_on",
)


def upsert_latest_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each appointment after applying all loads."""
    store = _merge_all_loads(
        read_table(spark, data_dir, "appointments"),
        LOAD_CUTS,
        appointments.merge_appointments,
    )
    return store.read(appointments.CURRENT_TABLE).select(
        "appointment_id", *VERSIONED_COLUMNS, "versions", "first_loaded_on"
    )


def refresh_monthly_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funnel rows after the last load, each with its change type."""
    log = read_table(spark, data_dir, "appointments")
    return funnel.funnel_changes(
        _merge_all_loads(log, LOAD_CUTS[-1:], funnel.refresh_funnel)
    )


def refresh_patient_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's totals after applying all loads."""
    log = read_table(spark, data_dir, "appointments")
    return patients.read_patient_totals(
        _merge_all_loads(log, LOAD_CUTS, patients.merge_patient_totals)
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each month's data arrived after month-end close."""
    return loads.summarize_late_arrivals(read_table(spark, data_dir, "appointments"))


def approx_active_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct attending patients per clinic, per month and overall from stored sketches."""
    sketches = active_patients.sketch_active_patients(
        read_table(spark, data_dir, "appointments")
    )
    stored_sketches = write_table(
        sketches, scratch_folder(spark, "sketches"), "active_patients", "parquet"
    )
    return active_patients.roll_up_active_patients(stored_sketches)


def _merge_all_loads(
    log: DataFrame,
    cutoff_dates: Sequence[date],
    merge_fn: Callable[[TableStore, str, DataFrame], bool],
) -> TableStore:
    store = TableStore(log.sparkSession, scratch_folder(log.sparkSession, "store"))
    for load_id, load_df in loads.split_into_loads(log, cutoff_dates).items():
        merge_fn(store, load_id, load_df)
    return store
