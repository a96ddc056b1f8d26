"""Command-line interface with one subcommand per job. Each subcommand prints the job's reports."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clinicmart.catalog import discover_queries
from clinicmart.functions.draws import DEFAULT_SEED
from clinicmart.operators.columns import MissingColumnsError
from clinicmart.plans.enrichment.catalogs import read_catalogs
from clinicmart.plans.enrichment.enrich import run_enrichment
from clinicmart.plans.incremental.nightly import merge_nightly_load
from clinicmart.plans.ingestion.mart_exports import RejectedFilesError, run_export_load
from clinicmart.plans.ingestion.raw_exports import run_ingestion
from clinicmart.plans.marts.from_exports import run_exports_to_marts
from clinicmart.plans.marts.from_raw_log import run_raw_log_to_marts
from clinicmart.plans.marts.star_schema import run_mart_build
from clinicmart.plans.profiling.exact import profile_reports
from clinicmart.plans.quality.reconciliation import (
    ReconciliationError,
    reconcile_written,
)
from clinicmart.plans.quality.validation import validate
from clinicmart.plans.registry.erasure import run_erasure
from clinicmart.plans.registry.recalls import write_call_lists
from clinicmart.runtime.files import MissingInputError
from clinicmart.schemas import APPOINTMENTS, get_schema_ddl
from clinicmart.session import build_session
from clinicmart.sources.outputs import Tables, table_manifest, write_table
from clinicmart.sources.store import TableStore
from clinicmart.sources.tables import (
    FORMATS,
    read_materialized,
    read_table,
    read_tables,
    read_with_inferred_schema,
)
from clinicmart.streaming import (
    appointments,
    cohorts,
    first_visits,
    plan_matches,
    sessions,
    visits,
)
from clinicmart.streaming.feeds import read_feed

MAX_DISPLAY_ROWS = 100
STREAMS = (
    "fact",
    "attendance",
    "sessions",
    "first-visits",
    "unique-visits",
    "cohorts",
    "plan-matches",
)
USER_ERRORS = (
    MissingInputError,
    MissingColumnsError,
    RejectedFilesError,
    ReconciliationError,
    FileExistsError,
)

Job = Callable[[SparkSession, argparse.Namespace], Tables]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name:32}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("clinicmart").setLevel(logging.INFO)
    spark = build_session(args.master)
    spark.sparkContext.setLogLevel(args.log_level)
    try:
        for name, report in args.job(spark, args).items():
            print(name)
            report.show(MAX_DISPLAY_ROWS, truncate=40)
    except USER_ERRORS as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _ingest(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """load the raw CSV exports of a landing folder into one working copy"""
    return run_ingestion(spark, args.input, args.output, args.format).reports


def _load_exports(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """load the enriched CSV exports of a landing folder for the marts"""
    return run_export_load(spark, args.input, args.output, args.fail_on_rejects).reports


def _profile(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """preview and describe any CSV or Parquet table"""
    return profile_reports(read_with_inferred_schema(spark, args.input))


def _enrich(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """add clinic, treatment, price, channel and synthetic identity to a raw log"""
    catalogs = read_catalogs(spark, args.catalogs) if args.catalogs else None
    options = args.ids_as_floats, args.format, args.export_headers, args.time_format
    return run_enrichment(
        spark, args.input, args.output, args.seed, catalogs, *options
    ).reports


def _validate(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """split an enriched log into clean and quarantined rows"""
    return validate(
        read_materialized(spark, args.input, APPOINTMENTS), args.output
    ).reports


def _build_marts(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """build the six reporting tables from a folder with the enriched log and catalogues"""
    options = args.as_of, args.format, args.export_headers, args.time_format
    return run_mart_build(spark, args.input, args.output, *options).reports


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """reconcile the marts against the appointment log they were built from"""
    return {
        "reconciliation": reconcile_written(
            read_table(spark, args.input, "appointments"), args.marts
        )
    }


def _raw_to_marts(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """profile, enrich and build the marts as one restartable job"""
    options = args.seed, args.as_of, args.format, args.time_format
    return {"funnel": run_raw_log_to_marts(spark, args.input, args.output, *options)}


def _exports_to_marts(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """build an enriched log and the marts from a landing folder of raw CSV exports with ids of any type"""
    catalogs = read_catalogs(spark, args.catalogs) if args.catalogs else None
    return run_exports_to_marts(
        spark, args.input, args.output, args.seed, catalogs, args.as_of
    ).reports


def _recall(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """write each clinic's call list of patients who are overdue for a repeat treatment"""
    tables = read_tables(spark, args.input, "visits", "patients")
    return {
        "recall_list": write_call_lists(
            *tables, args.as_of or date.today(), args.output
        )
    }


def _erase(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """copy registry, visits and care plans without the patients who are past the retention period"""
    return {
        "manifest": table_manifest(
            run_erasure(spark, args.input, args.output, args.cutoff)
        )
    }


def _merge_load(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """merge one load of the business log into the stored appointments, patient totals and funnel"""
    return merge_nightly_load(
        read_materialized(spark, args.input, APPOINTMENTS), args.load_id, args.output
    ).reports


def _stream(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """run a streaming job over the feed folders of the input, which are named after their tables"""

    def read_stream(
        name: str, max_batch_bytes: int | None = args.max_batch_bytes
    ) -> DataFrame:
        return read_feed(
            spark, f"{args.input}/{name}", get_schema_ddl(name), max_batch_bytes
        )

    output_dir = args.output
    store = TableStore(spark, args.output)
    interval = args.interval
    match args.name:
        case "fact":
            clinics = read_table(spark, args.input, "clinics")
            query = appointments.start_fact_append(
                read_stream("appointments"), clinics, output_dir, interval
            )
        case "attendance":
            query = appointments.start_daily_attendance(
                read_stream("appointments"), store, interval
            )
        case "sessions":
            query = sessions.start_booking_sessions(
                read_stream("appointments"), store, interval=interval
            )
        case "first-visits":
            query = first_visits.start_first_visits(
                read_stream("appointments_raw", max_batch_bytes=None), store, interval
            )
        case "unique-visits":
            query = visits.start_unique_visits(
                read_stream("visits"), output_dir, interval
            )
        case "cohorts":
            query = cohorts.start_cohort_activity(
                read_stream("visits"), store, interval
            )
        case _:
            query = plan_matches.start_plan_matches(
                read_stream("care_plans"),
                read_stream("visits"),
                store,
                interval=interval,
            )
    query.awaitTermination()
    return {}


def _query(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """run a ready-made query on a folder of input tables"""
    result = discover_queries()[args.name](spark, args.input)
    return {
        args.name: (
            write_table(result, args.output, args.name, args.format)
            if args.output
            else result
        )
    }


def _build_parser() -> argparse.ArgumentParser:
    options = {
        "input": {"help": "input file or folder"},
        "output": {"help": "output folder"},
        "marts": {"help": "folder of the written marts"},
        "--output": {"help": "folder to write the result to"},
        "--format": {
            "choices": FORMATS,
            "default": "csv",
            "help": "format of the written tables (default: csv)",
        },
        "--seed": {
            "type": int,
            "default": DEFAULT_SEED,
            "help": f"seed of all draws (default: {DEFAULT_SEED})",
        },
        "--as-of": {"type": date.fromisoformat, "help": "the day that counts as today"},
        "--cutoff": {
            "type": date.fromisoformat,
            "required": True,
            "help": "first day of the retention period",
        },
        "--time-format": {
            "action": "append",
            "default": [],
            "help": "also accept times like yyyy-MM-dd HH:mm:ssXXX",
        },
        "--catalogs": {
            "help": "folder with choice_weights, clinics and treatments (default: built in)"
        },
        "--ids-as-floats": {
            "action": "store_true",
            "help": "hash patient ids as if they had been read as floats",
        },
        "--export-headers": {
            "action": "store_true",
            "help": "spell columns as the exports do, such as PatientId",
        },
        "--fail-on-rejects": {
            "action": "store_true",
            "help": "fail if any file holds an unreadable time",
        },
        "--load-id": {
            "required": True,
            "help": "name of the load; one that was merged before is skipped",
        },
        "--interval": {
            "help": "time between batches, such as '5 minutes' (default: catch up and stop)"
        },
        "--max-batch-bytes": {"type": int, "help": "limit on the input of one batch"},
    }
    parser = argparse.ArgumentParser(
        prog="clinicmart", description="Clinic analytics on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master (default: that of spark-submit, or all local cores)",
    )
    parser.add_argument(
        "--log-level", default="ERROR", help="Spark's log level (default: ERROR)"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made queries")

    def add_command(
        name: str, job: Job, *arguments: str, names: Sequence[str] = ()
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        if names:
            subparser.add_argument(
                "name", choices=names, metavar="name", help="one of: %(choices)s"
            )
        for argument in ("input", *arguments):
            subparser.add_argument(argument, **options[argument])

    add_command("ingest", _ingest, "output", "--format")
    add_command("load-exports", _load_exports, "output", "--fail-on-rejects")
    add_command("profile", _profile)
    format_options = "--format", "--export-headers", "--time-format"
    add_command(
        "enrich",
        _enrich,
        "output",
        "--seed",
        "--catalogs",
        "--ids-as-floats",
        *format_options,
    )
    add_command("validate", _validate, "output")
    add_command("marts", _build_marts, "output", "--as-of", *format_options)
    add_command("reconcile", _reconcile, "marts")
    add_command(
        "raw-to-marts",
        _raw_to_marts,
        "output",
        "--seed",
        "--as-of",
        "--format",
        "--time-format",
    )
    add_command(
        "exports-to-marts",
        _exports_to_marts,
        "output",
        "--seed",
        "--catalogs",
        "--as-of",
    )
    add_command("recall", _recall, "output", "--as-of")
    add_command("erase", _erase, "output", "--cutoff")
    add_command("merge-load", _merge_load, "output", "--load-id")
    add_command(
        "stream", _stream, "output", "--interval", "--max-batch-bytes", names=STREAMS
    )
    add_command(
        "query", _query, "--output", "--format", names=sorted(discover_queries())
    )
    return parser
