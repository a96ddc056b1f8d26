"""Transactional Parquet tables for incremental and streaming jobs.

A transaction writes the affected partitions to new directories, then commits a small state file that
maps each partition to its directory. As a result, all tables in a store are updated atomically,
readers always see the latest committed snapshot, and a committed change is never applied twice.
A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
from bisect import bisect_left
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from itertools import count
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from clinicmart.functions.dates import month_label, to_month_index
from clinicmart.operators.joins import collect_parameters
from clinicmart.runtime.files import Files, MissingInputError
from clinicmart.runtime.scratch import materialize, scratch_scope

MAX_RANGE_PARTITIONS = 4096
FOLDERS_PER_TIER = 8
SMALL_FILES_PER_PARTITION = 8
SMALL_FILE_ROWS = 100_000

_PARTITION_COLUMN = "stored_part"

logger = logging.getLogger(__name__)


class TableStore:
    """A directory of tables that are committed together atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.files = Files(spark)

    def state(self, changes_ago: int = 0) -> StoreState:
        """Return the latest committed snapshot, or the one ``changes_ago`` commits before it."""
        version = self._count_states() - changes_ago
        if version <= 0:
            return StoreState(self)
        return StoreState(
            self, version, **json.loads(self.files.read_text(self._state_file(version)))
        )

    def read(self, table: str) -> DataFrame:
        """Read a table from the latest committed snapshot."""
        return self.state().read(table)

    def apply(
        self,
        change_id: str,
        update_fn: Callable[[StoreState], None],
        forget_earlier: bool = False,
    ) -> bool:
        """Run ``update_fn`` on the current state and commit. Return False if ``change_id`` was already applied.

        ``forget_earlier`` retains only this ID, which is enough for a stream because it replays only its last batch.
        """
        state = self.state()
        if change_id in state.applied:
            logger.info("Skipping %s, which %s already holds", change_id, self.folder)
            return False
        with scratch_scope(self.spark):
            update_fn(state)
        applied_ids = [change_id] if forget_earlier else [*state.applied, change_id]
        state_json = json.dumps(
            {"applied": applied_ids, "tables": state.tables, "layout": state.layout}
        )
        self.files.create_text(self._state_file(state.number + 1), state_json)
        logger.info("Applied %s to %s", change_id, self.folder)
        return True

    def unused_folders(self, retained_versions: int = 2) -> list[str]:
        """List data directories that no retained snapshot references. They can be deleted between transactions.

        Expiring by age alone is unsafe: a partition that is never updated stays in its original directory.
        """
        states = [self.state(changes_ago) for changes_ago in range(retained_versions)]
        tables = {table for state in states for table in state.tables}
        in_use = {
            path.split("/")[1]
            for state in states
            for table in tables
            for path in state.parts(table).values()
        }
        existing = (
            (table, name)
            for table in sorted(tables)
            for name in self.files.names(f"{self.folder}/{table}")
        )
        return [
            f"{self.folder}/{table}/{name}"
            for table, name in existing
            if name not in in_use
        ]

    def _state_file(self, version: int) -> str:
        return f"{self.folder}/_states/{version:010d}.json"

    def _count_states(self) -> int:
        """Find the latest version by exponential search to avoid a full listing. Versions are consecutive from 1."""
        upper = 1
        while self.files.exists(self._state_file(upper)):
            upper *= 2
        return bisect_left(
            range(1, upper),
            True,
            key=lambda version: not self.files.exists(self._state_file(version)),
        )


@dataclass
class StoreState:
    """A snapshot of a store. Its writes are not visible to other readers until they are committed."""

    _store: TableStore
    number: int = 0
    applied: list[str] = field(default_factory=list)
    tables: dict[str, dict] = field(default_factory=dict)
    layout: dict[str, int] = field(default_factory=dict)

    def range_part(self, key: str, width: int) -> Column:
        """Return the range partition for a sequential key, so that a load affects only recent ranges.

        The first commit fixes the width permanently, since changing it would break lookups of existing rows.
        """
        return pmod(
            floor(col(key) / self.layout.setdefault(key, width)),
            lit(MAX_RANGE_PARTITIONS),
        )

    def hash_part(self, key: str) -> Column:
        """Return the hash partition for a randomly accessed key. The first commit fixes the count at one per core."""
        n_partitions = min(
            self._store.spark.sparkContext.defaultParallelism, MAX_RANGE_PARTITIONS
        )
        return pmod(
            xxhash64(col(key).cast("string")),
            lit(self.layout.setdefault(f"{key} parts", n_partitions)),
        )

    def parts(self, table: str) -> dict[str, str]:
        """Map each partition of a table to its directory, relative to the store root."""
        return dict(self.tables[table]["parts"]) if table in self.tables else {}

    def read(
        self,
        table: str,
        parts: Iterable[str] | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table or selected partitions. If ``like`` is given, a missing table is empty with that schema."""
        if table not in self.tables:
            if like is None:
                raise MissingInputError(f"No table {table} in {self._store.folder}")
            return like.limit(0)
        partition_paths = self.parts(table)
        selected = (
            partition_paths
            if parts is None
            else (name for name in parts if name in partition_paths)
        )
        reader = self._store.spark.read.schema(
            StructType.fromJson(self.tables[table]["schema"])
        )
        return reader.parquet(
            *(f"{self._store.folder}/{partition_paths[name]}" for name in selected)
        )

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows to a table and return them, read back from storage.

        When a tier reaches :data:`FOLDERS_PER_TIER` directories, they are compacted into one in the next tier.
        The active directory count and write amplification thus grow logarithmically with the number of appends.
        """
        appended_df = self._write_whole(table, df, kept=self.parts(table))
        for tier in count():
            retained = {
                name: path
                for name, path in self.parts(table).items()
                if not name.startswith(f"{tier}:")
            }
            if (
                len(tier_partitions := self.parts(table).keys() - retained.keys())
                < FOLDERS_PER_TIER
            ):
                return appended_df
            self._write_whole(
                table, self.read(table, tier_partitions), retained, tier + 1
            )

    def overwrite(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite an entire table and read it back. Intended for small tables."""
        return self._write_whole(table, df, kept={})

    def merge(
        self,
        table: str,
        changes: DataFrame,
        partition: Column,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``merge_fn(existing_rows, changes)``.

        ``partition`` is a non-null number or month label derived from a row's key. Partitions that
        become empty are dropped from the table.
        """
        changes = materialize(changes)
        affected = collect_partition_names(changes, partition)
        self.replace(
            table,
            merge_fn(self.read(table, affected, like=changes), changes),
            partition,
            affected,
        )

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition: Column,
        affected_partitions: Iterable[str],
        scanned: DataFrame | None = None,
        row_counts: DataFrame | None = None,
    ) -> None:
        """Overwrite ``affected_partitions`` with ``df`` plus any ``scanned`` rows.

        ``scanned`` rows come directly from files and are written by the task that reads them. They are shuffled
        only for partitions where they would produce more than :data:`SMALL_FILES_PER_PARTITION` small files.
        Finding those partitions requires a scan unless ``row_counts`` has the ``count`` of ``scanned`` rows
        per ``part`` and task.
        """
        folder = f"{table}/{uuid4().hex}"
        output_path = f"{self._store.folder}/{folder}"
        partitioned_df = _compact_partitions(df, scanned, partition, row_counts)
        partitioned_df.write.partitionBy(_PARTITION_COLUMN).parquet(output_path)
        partition_dirs = (
            name
            for name in self._store.files.names(output_path)
            if name.startswith(_PARTITION_COLUMN)
        )
        written = {
            name.partition("=")[2]: f"{folder}/{name}" for name in partition_dirs
        }
        replaced = set(affected_partitions)
        retained = {
            name: path
            for name, path in self.parts(table).items()
            if name not in replaced
        }
        self._record(table, partitioned_df.drop(_PARTITION_COLUMN), retained | written)

    def _write_whole(
        self, table: str, df: DataFrame, kept: dict[str, str], tier: int = 0
    ) -> DataFrame:
        folder = f"{table}/{uuid4().hex}"
        df.write.parquet(f"{self._store.folder}/{folder}")
        self._record(table, df, {**kept, f"{tier}:{folder}": folder})
        return self.read(table, [f"{tier}:{folder}"])

    def _record(self, table: str, df: DataFrame, parts: dict[str, str]) -> None:
        self.tables[table] = {"schema": df.schema.jsonValue(), "parts": parts}


def collect_partition_names(df: DataFrame, partition: Column) -> list[str]:
    """Collect the distinct partition names of the rows in ``df``."""
    names_df = df.select(partition.cast("string")).distinct()
    return [name for (name,) in collect_parameters(names_df, "parts of a stored table")]


def month_partition(time_column: str) -> Column:
    """Return the partition expression for a table partitioned by month."""
    return month_label(to_month_index(time_column))


def collect_months_in_range(df: DataFrame, start: Column, end: Column) -> list[str]:
    """Collect the labels of all months between any row's ``start`` and ``end``, inclusive."""
    ranges = df.select(
        to_month_index(start).alias("first"), to_month_index(end).alias("last")
    )
    return collect_partition_names(
        ranges.select(explode(sequence("first", "last")).alias("month")),
        month_label("month"),
    )


def _compact_partitions(
    df: DataFrame,
    scanned: DataFrame | None,
    partition: Column,
    row_counts: DataFrame | None,
) -> DataFrame:
    df = df.withColumn(_PARTITION_COLUMN, partition)
    if scanned is None:
        return df.hint("rebalance", _PARTITION_COLUMN)
    scanned = scanned.withColumn(_PARTITION_COLUMN, partition)
    if row_counts is None:
        row_counts = scanned.groupBy(
            col(_PARTITION_COLUMN).alias("part"), spark_partition_id()
        ).count()
    small_files = row_counts.where(col("count") < SMALL_FILE_ROWS).select(
        col("part").cast("string").alias(_PARTITION_COLUMN)
    )
    fragmented = (
        small_files.groupBy(_PARTITION_COLUMN)
        .count()
        .where(col("count") > SMALL_FILES_PER_PARTITION)
    )
    is_fragmented = (
        col(_PARTITION_COLUMN)
        .cast("string")
        .isin(collect_partition_names(fragmented, col(_PARTITION_COLUMN)))
    )
    rebalanced_df = df.unionByName(scanned.where(is_fragmented)).hint(
        "rebalance", _PARTITION_COLUMN
    )
    return rebalanced_df.unionByName(scanned.where(~is_fragmented))
