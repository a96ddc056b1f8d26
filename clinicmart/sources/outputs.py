"""Write output tables.

Each table is written to a staging path and renamed on completion, so a failed run never corrupts
published data. Related tables are published only after all of them have been staged.
A replaced table is kept in ``_previous`` for rollback. If the target path holds data that this
library did not write, the write fails and leaves it untouched.
"""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial, reduce
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructField, StructType

from clinicmart.functions.amounts import count_rows
from clinicmart.functions.base import named
from clinicmart.runtime.files import Files
from clinicmart.session import session_settings
from clinicmart.sources.csv_format import (
    READ_OPTIONS,
    WRITE_OPTIONS,
    as_csv_value,
    from_csv_value,
)
from clinicmart.sources.tables import FORMATS

Tables = dict[str, DataFrame]
Result = TypeVar("Result")

_SCHEMA_FILE = "_schema.json"
# Each task keeps one open writer per partition and falls back to sorting only at this limit.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """A job's output tables and summary reports, read back from storage."""

    tables: Tables
    reports: Tables


@dataclass(frozen=True)
class StagedTable:
    """A fully written table that is not yet visible to readers."""

    files: Files
    path: str
    renames: Sequence[tuple[str, str]]

    def publish(self) -> str:
        """Replace any previous version with the staged table and return its path."""
        for source, target in self.renames:
            self.files.rename(source, target)
        logger.info("Wrote %s", self.path)
        return self.path


def write_draft(
    table: DataFrame,
    folder: str,
    name: str,
    file_format: str = "csv",
    partition_by: Sequence[str] = (),
    few_partitions: bool = False,
) -> StagedTable:
    """Stage a directory of part files to be published as ``folder/name.csv`` or ``.parquet``.

    Set ``few_partitions`` for two or three partitions: tasks then write directly to each, without a shuffle or sort.
    """
    if file_format not in FORMATS:
        raise ValueError(
            f"Unknown format {file_format!r}; use one of {', '.join(FORMATS)}"
        )
    files = Files(table.sparkSession)
    path = f"{folder}/{name}.{file_format}"
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    staging_path = f"{folder}/_draft-{name}-{run_id}"
    existing_formats = [
        fmt for fmt in FORMATS if files.exists(f"{folder}/{name}.{fmt}/{_SCHEMA_FILE}")
    ]
    if files.exists(path) and file_format not in existing_formats:
        raise FileExistsError(
            f"{path} is not an earlier output and will not be replaced"
        )

    # Without rebalancing, every task would write a file into every partition.
    output_df = (
        table.hint("rebalance", *partition_by)
        if partition_by and not few_partitions
        else table
    )
    if file_format == "csv":
        writer = output_df.select(*map(as_csv_value, table.schema)).write.options(
            **WRITE_OPTIONS
        )
    else:
        writer = output_df.write
    with session_settings(
        table.sparkSession, _CONCURRENT_WRITER_SETTINGS if few_partitions else {}
    ):
        writer.partitionBy(*partition_by).format(file_format).save(staging_path)
    save_schema(files, staging_path, table.schema)
    backups = [
        (f"{folder}/{name}.{fmt}", f"{folder}/_previous/{name}-{run_id}.{fmt}")
        for fmt in existing_formats
    ]
    return StagedTable(files, path, [*backups, (staging_path, path)])


def write_table(
    table: DataFrame,
    folder: str,
    name: str,
    file_format: str = "csv",
    partition_by: Sequence[str] = (),
    few_partitions: bool = False,
) -> DataFrame:
    """Write ``folder/name.csv`` or ``.parquet`` as a directory of part files and read the table back."""
    staged = write_draft(table, folder, name, file_format, partition_by, few_partitions)
    return read_back(table.sparkSession, staged.publish())


def write_tables(
    tables: Mapping[str, DataFrame], folder: str, file_format: str = "csv"
) -> Tables:
    """Write tables concurrently and read them back. If any write fails, no table is replaced."""
    writers = {
        name: partial(write_draft, table, folder, name, file_format)
        for name, table in tables.items()
    }
    return stage_and_publish(next(iter(tables.values())).sparkSession, writers)


def stage_and_publish(
    spark: SparkSession, writers: Mapping[str, Callable[[], StagedTable]]
) -> Tables:
    """Run the writers concurrently and publish the staged tables once all have succeeded."""
    paths = {
        name: staged.publish()
        for name, staged in run_concurrently(spark, writers).items()
    }
    return run_concurrently(
        spark, {name: partial(read_back, spark, path) for name, path in paths.items()}
    )


def write_reports(reports: Mapping[str, DataFrame], output_folder: str) -> Tables:
    """Write a job's reports as CSV to ``output_folder/reports``."""
    return write_tables(reports, f"{output_folder}/reports")


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent jobs concurrently so that straggler tasks do not leave the cluster idle."""
    # Each thread needs its own copy of the session's local properties, which Spark uses to track the running query.
    targets = {
        name: inheritable_thread_target(spark)(job) for name, job in jobs.items()
    }
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = {
            name: pool.submit(copy_context().run, target)
            for name, target in targets.items()
        }
    return {name: future.result() for name, future in futures.items()}


def save_schema(files: Files, path: str, schema: StructType) -> None:
    """Save the schema in the table directory, if missing, so that even an empty table can be read back."""
    if not files.exists(f"{path}/{_SCHEMA_FILE}"):
        files.create_text(f"{path}/{_SCHEMA_FILE}", schema.json())


def read_back(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`write_table`, restoring its exact types and values."""
    schema = StructType.fromJson(
        json.loads(Files(spark).read_text(f"{path}/{_SCHEMA_FILE}"))
    )
    if path.endswith(".parquet"):
        return spark.read.schema(schema).parquet(path).select(*map(named, schema.names))
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    raw_df = (
        spark.read.schema(string_schema)
        .options(**READ_OPTIONS, lineSep=WRITE_OPTIONS["lineSep"])
        .csv(path)
    )
    return raw_df.withColumns(
        {
            field.name: from_csv_value(field)
            for field in schema
            if field.dataType != StringType()
        }
    )


def table_manifest(
    tables: Mapping[str, DataFrame], **subtotals: DataFrame
) -> DataFrame:
    """Return row and column counts per table, summing ``n_rows`` from any ``subtotals`` to avoid a rescan."""

    def summarize_table(name: str) -> DataFrame:
        df, weight = (
            (subtotals[name], "n_rows") if name in subtotals else (tables[name], None)
        )
        return build_manifest_row(name, df, len(tables[name].columns), weight)

    return reduce(DataFrame.unionByName, map(summarize_table, tables))


def build_manifest_row(
    name: str, df: DataFrame, n_columns: int, weight: str | None = None
) -> DataFrame:
    """Build one manifest row. ``df`` may be a narrow projection of the table, which is faster to count."""
    n_rows = count_rows(weight).alias("n_rows")
    return df.agg(
        lit(name).alias("table_name"), n_rows, lit(n_columns).alias("n_columns")
    )
