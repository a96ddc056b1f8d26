"""Job that builds and writes all six reporting tables."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clinicmart.functions.dates import parse_time_strictly
from clinicmart.operators.columns import rename_case_sensitive, require_columns
from clinicmart.plans.marts.cohorts import build_cohort_retention
from clinicmart.plans.marts.dimensions import (
    PATIENT_ATTRIBUTES,
    build_dim_clinics,
    build_dim_patients,
)
from clinicmart.plans.marts.fact import build_fact_appointments
from clinicmart.plans.marts.funnel import build_monthly_funnel, aggregate_by_cell
from clinicmart.plans.marts.reports import (
    count_tiers,
    rank_clinics_by_revenue,
    summarize_marts,
    aggregate_by_tier,
)
from clinicmart.runtime.scratch import materialize
from clinicmart.schemas import APPOINTMENTS, EXPORT_HEADERS, ROW_ORDER, TIME_COLUMNS
from clinicmart.sources.outputs import (
    StagedTable,
    JobResult,
    Tables,
    stage_and_publish,
    table_manifest,
    write_draft,
    write_reports,
)
from clinicmart.sources.tables import find_tables, read_materialized, read_tables

INPUTS = ("appointments", "clinics", "treatments")
REQUIRED_LOG_COLUMNS = (
    ROW_ORDER,
    "patient_id",
    "appointment_id",
    *TIME_COLUMNS,
    *PATIENT_ATTRIBUTES,
    "no_show",
    "clinic_tier",
    "treatment_category",
    "revenue_usd",
    "is_first_visit",
    "satisfaction_score",
    "booking_lead_days",
)

_EXPORT_HEADERS_BY_TABLE = {
    "fact_appointments": {
        column: header
        for header, column in EXPORT_HEADERS.items()
        if column != "no_show"
    },
    "dim_patients": {"patient_id": "PatientId"},
}


def run_mart_build(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    as_of: date | None = None,
    file_format: str = "csv",
    export_headers: bool = False,
    time_formats: Sequence[str] = (),
) -> JobResult:
    """Build the marts as Parquet or CSV from the enriched appointment log and the clinic and treatment catalogues.

    Missing inputs and unparseable timestamps fail the job before any table is replaced. ``time_formats``
    are accepted in addition to the standard format; see :func:`clinicmart.functions.dates.parse_time`.
    """
    log_path, *_ = find_tables(spark, input_folder, INPUTS)
    appointments = read_materialized(spark, log_path, APPOINTMENTS, time_formats)
    clinics, treatments = read_tables(spark, input_folder, "clinics", "treatments")
    if unparsed_columns := [
        name
        for name, dtype in appointments.dtypes
        if name in TIME_COLUMNS and dtype == "string"
    ]:
        parsed_times = {
            name: parse_time_strictly(name, formats=time_formats)
            for name in unparsed_columns
        }
        appointments = materialize(appointments.withColumns(parsed_times))
    cells = materialize_cell_totals(appointments)
    tables = write_marts(
        appointments,
        clinics,
        treatments,
        output_folder,
        as_of,
        file_format,
        export_headers,
        cells,
    )
    return JobResult(
        tables, write_reports(build_mart_reports(tables, cells), output_folder)
    )


def materialize_cell_totals(appointments: DataFrame) -> DataFrame:
    """Aggregate the appointment log by cell and materialize it for reuse by the funnel and the reports."""
    require_columns(appointments, REQUIRED_LOG_COLUMNS, "the appointment log")
    return materialize(aggregate_by_cell(appointments))


def write_marts(
    appointments: DataFrame,
    clinics: DataFrame,
    treatments: DataFrame,
    folder: str,
    as_of: date | None = None,
    file_format: str = "csv",
    export_headers: bool = False,
    cells: DataFrame | None = None,
) -> Tables:
    """Write the six tables concurrently and return them as read back. If any write fails, no table is replaced.

    For Parquet, the fact table is partitioned by month to allow partition pruning. ``export_headers``
    uses the booking system's column names, such as ``PatientId``, for dashboards that depend on them.
    Pass the result of :func:`materialize_cell_totals` as ``cells`` to share it with subsequent reports.
    """
    require_columns(appointments, REQUIRED_LOG_COLUMNS, "the appointment log")
    require_columns(clinics, ("clinic_id", "tier"), "clinics")
    builders = {
        "fact_appointments": lambda: build_fact_appointments(appointments, clinics),
        "dim_patients": lambda: build_dim_patients(appointments),
        "dim_clinics": lambda: build_dim_clinics(clinics, as_of),
        "dim_treatments": lambda: treatments,
        "agg_monthly_funnel": lambda: build_monthly_funnel(appointments, cells),
        "agg_cohort_retention": lambda: build_cohort_retention(appointments),
    }

    def build_and_stage(name: str) -> StagedTable:
        renames = _EXPORT_HEADERS_BY_TABLE.get(name, {}) if export_headers else {}
        partition_by = (
            ["appt_yearmonth"]
            if (name, file_format) == ("fact_appointments", "parquet")
            else []
        )
        return write_draft(
            rename_case_sensitive(builders[name](), renames),
            folder,
            name,
            file_format,
            partition_by,
        )

    return stage_and_publish(
        appointments.sparkSession,
        {name: partial(build_and_stage, name) for name in builders},
    )


def build_mart_reports(tables: Tables, cells: DataFrame) -> Tables:
    """Build the summary reports for a mart build.

    The written fact table is read only for its row count; its totals come from :func:`materialize_cell_totals`.
    The written patient dimension is scanned once for all reports.
    """
    tiers = aggregate_by_tier(tables["dim_patients"])
    return {
        "manifest": table_manifest(tables, dim_patients=tiers),
        "mart_kpis": summarize_marts(
            cells, tiers, tables["agg_monthly_funnel"], summed=True
        ),
        "ltv_tier_distribution": count_tiers(tiers, summed=True),
        "revenue_leaderboard": rank_clinics_by_revenue(cells, summed=True),
    }
