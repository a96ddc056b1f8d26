"""Ingest exports of the enriched log as input for the marts."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import coalesce, lit

from clinicmart.operators.joins import broadcast_if_small
from clinicmart.plans.ingestion.records import parse_exports
from clinicmart.schemas import APPOINTMENTS, EXPORT_HEADERS, ROW_ORDER
from clinicmart.sources.landing import Delivery
from clinicmart.sources.outputs import JobResult, write_reports, write_tables

_NON_PASSTHROUGH_COLUMNS = {ROW_ORDER, "loaded_on", *EXPORT_HEADERS.values()}
ENRICHED_HEADERS = {
    **EXPORT_HEADERS,
    **{name: name for name in APPOINTMENTS if name not in _NON_PASSTHROUGH_COLUMNS},
}
DEFAULTS = {"revenue_usd": 0.0, "booking_lead_days": 0, "is_first_visit": False}


class RejectedFilesError(ValueError):
    """Raised when input files contain unparseable timestamps."""


def run_export_load(
    spark: SparkSession,
    landing_folder: str,
    output_folder: str,
    fail_on_rejects: bool = False,
) -> JobResult:
    """Load every ``*.csv`` file in a landing folder into ``appointments`` in the output folder."""
    return load_exports(
        Delivery.from_path(spark, landing_folder), output_folder, fail_on_rejects
    )


def load_exports(
    delivery: Delivery, output_folder: str, fail_on_rejects: bool = False
) -> JobResult:
    """Write the typed log with all its columns as Parquet, and report rejected files and records.

    One unparseable timestamp rejects the whole file, since its other timestamps may also be in the wrong format.
    With ``fail_on_rejects``, any rejection raises after the rejected files report is written, without writing the log.
    """
    exports = parse_exports(delivery, ENRICHED_HEADERS, APPOINTMENTS)
    reports = write_reports(
        {"rejected_files": exports.first_unreadable_times()}, output_folder
    )
    rejected_df = reports["rejected_files"]
    if fail_on_rejects and (example := rejected_df.orderBy("file_id").first()):
        raise RejectedFilesError(
            f"{rejected_df.count()} file(s) rejected, such as {example.file_name}: "
            f"record {example.record_no} has {example.column_name} {example.text!r}"
        )

    accepted_df = exports.log().join(
        broadcast_if_small(rejected_df.select("file_id")), "file_id", "left_anti"
    )
    log = accepted_df.withColumns(
        {name: coalesce(name, lit(value)) for name, value in DEFAULTS.items()}
    )
    outputs = {"appointments": log, "overlong_records": exports.overlong_records()}
    return JobResult(write_tables(outputs, output_folder, "parquet"), reports)
