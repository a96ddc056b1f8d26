"""Profiling, enrichment and the mart build as one restartable job."""

import hashlib
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicmart.functions.amounts import sum_dollars
from clinicmart.functions.dates import is_unparseable_time, parse_time
from clinicmart.functions.draws import DEFAULT_SEED
from clinicmart.plans.enrichment.catalogs import CATALOG_TABLES, Catalogs, read_catalogs
from clinicmart.plans.enrichment.enrich import enrich_log
from clinicmart.plans.marts.fact import build_fact_appointments
from clinicmart.plans.marts.star_schema import write_marts
from clinicmart.plans.profiling.exact import profile_reports
from clinicmart.runtime.files import Files
from clinicmart.runtime.scratch import materialize
from clinicmart.schemas import APPOINTMENTS_RAW, TIME_COLUMNS
from clinicmart.sources.outputs import (
    Tables,
    read_back,
    write_reports,
    write_table,
    write_tables,
)
from clinicmart.sources.tables import find_tables, read_materialized

logger = logging.getLogger(__name__)


def run_raw_log_to_marts(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    seed: int = DEFAULT_SEED,
    as_of: date | None = None,
    file_format: str = "csv",
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Write the six reporting tables from the raw log and return the funnel totals per month and clinic.

    Rows with unparseable timestamps are quarantined rather than failing the build. A restart skips
    completed stages and reruns the incomplete one; changing the inputs or settings starts a new run.
    """
    files = Files(spark)
    input_paths = find_tables(
        spark, input_folder, ("appointments_raw", *CATALOG_TABLES)
    )
    settings = repr(
        (
            [(path, files.stamp(path)) for path in input_paths],
            seed,
            as_of,
            file_format,
            *time_formats,
        )
    )
    checkpoint = _RunCheckpoint(
        files,
        f"{output_folder}/_progress",
        hashlib.sha256(settings.encode()).hexdigest()[:16],
    )
    catalogs = read_catalogs(spark, input_folder)

    @cache
    def read_raw_log() -> DataFrame:
        return read_materialized(spark, input_paths[0], APPOINTMENTS_RAW)

    def enrich() -> None:
        enriched = enrich_log(read_raw_log(), catalogs, seed, time_formats=time_formats)
        write_table(enriched, output_folder, "appointments_enriched", "parquet")

    def build_marts() -> None:
        enriched = read_back(spark, f"{output_folder}/appointments_enriched.parquet")
        valid_rows, invalid_rows = split_by_valid_timestamps(enriched, time_formats)
        write_table(invalid_rows, output_folder, "quarantine", file_format)
        write_marts(
            valid_rows,
            catalogs.clinics,
            catalogs.treatments,
            output_folder,
            as_of,
            file_format,
        )

    checkpoint.run(
        "profile", lambda: write_reports(profile_reports(read_raw_log()), output_folder)
    )
    checkpoint.run("enrich", enrich)
    checkpoint.run("marts", build_marts)

    funnel = read_back(spark, f"{output_folder}/agg_monthly_funnel.{file_format}")
    counts = (
        F.sum(name).alias(name)
        for name in ("total_leads", "new_patients", "attended", "no_shows")
    )
    return funnel.groupBy("yearmonth", "clinic_id").agg(
        *counts, sum_dollars("total_revenue").alias("total_revenue")
    )


def write_fact_from_raw_log(
    raw: DataFrame,
    catalogs: Catalogs,
    output_folder: str,
    time_formats: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
    file_format: str = "parquet",
) -> Tables:
    """Enrich a raw log and write only ``fact_appointments``; rows with unparseable timestamps go to ``quarantine``."""
    enriched = materialize(enrich_log(raw, catalogs, seed, time_formats=time_formats))
    valid_rows, invalid_rows = split_by_valid_timestamps(enriched, time_formats)
    outputs = {
        "fact_appointments": build_fact_appointments(valid_rows, catalogs.clinics),
        "quarantine": invalid_rows,
    }
    return write_tables(outputs, output_folder, file_format)


def split_by_valid_timestamps(
    appointments: DataFrame, time_formats: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return valid rows with timestamps parsed, and invalid rows unchanged. Missing timestamps count as valid."""
    is_invalid = is_unparseable_time(
        "scheduled_day", time_formats
    ) | is_unparseable_time("appointment_day", time_formats)
    parsed_timestamps = {
        name: parse_time(name, formats=time_formats) for name in TIME_COLUMNS
    }
    return appointments.where(~is_invalid).withColumns(
        parsed_timestamps
    ), appointments.where(is_invalid)


class _RunCheckpoint:
    """Track the latest run's completed stages with marker files. A different settings hash starts a new run."""

    def __init__(self, files: Files, folder: str, settings_hash: str):
        runs = files.names(folder)
        run_name = (
            runs[-1]
            if runs and runs[-1].endswith(settings_hash)
            else f"{len(runs):06d}-{settings_hash}"
        )
        self._files = files
        self._folder = f"{folder}/{run_name}"
        files.make_folder(self._folder)

    def run(self, stage: str, stage_fn: Callable[[], object]) -> None:
        marker_path = f"{self._folder}/{stage}"
        if self._files.exists(marker_path):
            logger.info("Skipping the finished stage %s", stage)
        else:
            stage_fn()
            self._files.create_text(marker_path, "finished\n")
