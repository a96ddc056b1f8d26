"""The end-to-end enrichment pipeline and the job that writes its output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from clinicmart.functions.base import named
from clinicmart.functions.dates import booking_lead_days, parse_time
from clinicmart.functions.draws import DEFAULT_SEED
from clinicmart.operators.columns import (
    rename_case_sensitive,
    require_columns,
    trim_headers,
)
from clinicmart.operators.joins import broadcast_if_small, join_lookup
from clinicmart.operators.weighted import materialize_if_small
from clinicmart.plans.enrichment import assignments
from clinicmart.plans.enrichment.catalogs import Catalogs, build_preset_catalogs
from clinicmart.plans.enrichment.reports import (
    REPORTED_COLUMNS,
    build_enrichment_reports,
)
from clinicmart.runtime.scratch import materialize
from clinicmart.schemas import (
    APPOINTMENTS_RAW,
    ENRICHED_COLUMNS,
    EXPORT_HEADERS,
    ROW_ORDER,
    TIME_COLUMNS,
)
from clinicmart.session import CODEGEN_SETTINGS, session_settings
from clinicmart.sources.outputs import (
    JobResult,
    Tables,
    build_manifest_row,
    table_manifest,
    write_reports,
    write_tables,
)
from clinicmart.sources.tables import read_materialized

REQUIRED_COLUMNS = (
    ROW_ORDER,
    "patient_id",
    "gender",
    *TIME_COLUMNS,
    "age",
    "scholarship",
    "no_show",
)


def enrich_log(
    raw_df: DataFrame,
    catalogs: Catalogs,
    seed: int = DEFAULT_SEED,
    ids_as_floats: bool = False,
    calendar_days: bool = False,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Append fourteen business columns to the raw log, leaving its source columns unchanged.

    The first visit is a patient's first row in the log, not the earliest date, and may be a no-show.
    Only that row's number and the patient's name pool are joined back, salting skewed keys (shared accounts);
    everything else is derived per row. ``ids_as_floats`` preserves clinic assignments made from ids
    read as floats, and ``calendar_days`` measures lead time between dates rather than timestamps.
    ``time_formats`` are accepted in addition to the default; see :func:`clinicmart.functions.dates.parse_time`.
    """
    raw_df = trim_headers(raw_df).drop(*ENRICHED_COLUMNS)
    require_columns(raw_df, REQUIRED_COLUMNS, "the raw log")
    weights = materialize_if_small(catalogs.choice_weights)
    clinics = catalogs.clinics.select(
        "clinic_id", "clinic_name", col("tier").alias("clinic_tier")
    )
    treatments = catalogs.treatments.select(
        "treatment_id",
        "treatment_name",
        col("category").alias("treatment_category"),
        "base_price",
    )

    patients = materialize(assignments.get_first_occurrences(raw_df))
    # Pack passthrough columns into a struct to avoid name collisions with intermediate columns.
    passthrough = [name for name in raw_df.columns if name not in REQUIRED_COLUMNS]
    packed_df = raw_df.select(
        *REQUIRED_COLUMNS, struct(*map(named, passthrough)).alias("_others")
    )
    joined_df = (
        join_lookup(packed_df, patients, ["patient_id"], [ROW_ORDER])
        .transform(assignments.with_pseudonym, weights, seed)
        .transform(assignments.with_clinic, weights, ids_as_floats)
        .join(broadcast_if_small(clinics), "clinic_id", "left")
        .transform(assignments.with_treatment, weights, seed)
        .transform(assignments.with_channel, weights, seed)
        .join(broadcast_if_small(treatments), "treatment_id", "left")
    )
    scheduled_ts, appointment_ts = (
        parse_time(col(name).cast("string"), formats=time_formats)
        for name in TIME_COLUMNS
    )
    derived_columns = {
        "revenue_usd": assignments.billed_price(seed),
        "is_first_visit": col(ROW_ORDER) == col("first_row"),
        "satisfaction_score": assignments.satisfaction_score(seed),
        "booking_lead_days": booking_lead_days(
            scheduled_ts, appointment_ts, calendar_days
        ),
    }
    source_columns = (
        col("_others")[name].alias(name) if name in passthrough else name
        for name in raw_df.columns
    )
    return joined_df.withColumns(derived_columns).select(
        *source_columns, *ENRICHED_COLUMNS
    )


def run_enrichment(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    seed: int = DEFAULT_SEED,
    catalogs: Catalogs | None = None,
    ids_as_floats: bool = False,
    file_format: str = "csv",
    export_headers: bool = False,
    time_formats: Sequence[str] = (),
) -> JobResult:
    """Enrich a raw CSV or Parquet log and write it with its catalogs as input for the mart build.

    ``export_headers`` uses the booking system's column names, such as ``PatientId``.
    """
    raw_df = read_materialized(spark, input_path, APPOINTMENTS_RAW)
    catalogs = catalogs or build_preset_catalogs(spark)
    enriched_df = enrich_log(
        raw_df, catalogs, seed, ids_as_floats, time_formats=time_formats
    )
    tables = write_enriched(
        enriched_df, catalogs, output_folder, file_format, export_headers
    )
    enriched_df = tables["appointments_enriched"]
    # Every CSV scan parses the whole table, so materialize it once for all reports.
    report_df = (
        materialize(enriched_df.select(*REPORTED_COLUMNS))
        if file_format == "csv"
        else enriched_df
    )
    manifest = table_manifest({"raw": raw_df}).unionByName(
        build_manifest_row("enriched", report_df, len(enriched_df.columns))
    )
    return JobResult(
        tables,
        write_reports(
            {"manifest": manifest, **build_enrichment_reports(report_df)}, output_folder
        ),
    )


def write_enriched(
    enriched_df: DataFrame,
    catalogs: Catalogs,
    folder: str,
    file_format: str = "csv",
    export_headers: bool = False,
) -> Tables:
    """Write the enriched log and both catalogs, then read them back with their canonical column names."""
    header_mapping = EXPORT_HEADERS if export_headers else {}
    output_df = rename_case_sensitive(
        enriched_df, {column: header for header, column in header_mapping.items()}
    )
    outputs = {
        "appointments_enriched": output_df,
        "clinics": catalogs.clinics,
        "treatments": catalogs.treatments,
    }
    with session_settings(enriched_df.sparkSession, CODEGEN_SETTINGS):
        tables = write_tables(outputs, folder, file_format)
    return tables | {
        "appointments_enriched": rename_case_sensitive(
            tables["appointments_enriched"], header_mapping
        )
    }
