"""Aggregations for selecting rows and counting labels. All use map-side partial aggregation before the shuffle."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    concat_ws,
    count,
    desc,
    grouping,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from clinicmart.functions.amounts import count_rows, safe_divide
from clinicmart.functions.base import (
    ColumnOrName,
    alias_columns,
    as_column,
    all_not_null,
    named,
)
from clinicmart.operators.joins import MAX_BROADCAST_BYTES
from clinicmart.runtime.scratch import materialize
from clinicmart.schemas import ROW_ORDER

ALL = "ALL"
MIN_SKETCH_TASKS = 2048
# Each Bloom filter word is broadcast with its index, so an entry takes two longs (16 bytes).
FILTER_WORDS = MAX_BROADCAST_BYTES // 16
FILTER_BITS_PER_KEY = 4


class VersionSplit(NamedTuple):
    """Rows with guaranteed unique keys (``sole``), possible duplicates (``rivals``), and ``counts`` of unique keys."""

    sole: DataFrame
    rivals: DataFrame
    counts: DataFrame


def first_non_null(value: ColumnOrName, order: ColumnOrName = ROW_ORDER) -> Column:
    """Return the group's first non-null value by ``order``. Spark's ``first`` is unordered; ``min_by`` keeps nulls."""
    value = as_column(value)
    return min_by(value, when(value.isNotNull(), as_column(order)))


def get_latest_versions(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Return the latest record per key by row order, with any ``aggregates`` computed over all rows for that key."""
    record = struct(
        *(named(name) for name in df.columns if name != key and name not in aggregates)
    )
    latest_df = df.groupBy(key).agg(
        max_by(record, ROW_ORDER).alias("_latest"), *alias_columns(aggregates)
    )
    return latest_df.select(key, "_latest.*", *aggregates)


def split_by_key_uniqueness(
    df: DataFrame, key: str, part: Column | None = None
) -> VersionSplit:
    """Separate rows with guaranteed unique keys from possible duplicates, which need :func:`get_latest_versions`.

    Only the keys are shuffled. Duplicate keys are broadcast as a bounded-size Bloom filter, so the possible
    duplicates include every row with a duplicate key, plus false positives that increase as the filter fills.

    If ``part``, a partition expression derived from the key, is given, the same pass counts the keys that
    occur once, grouped by ``part`` and input ``task``. This predicts which files those tasks would write.
    """
    word_index = pmod(xxhash64(key), lit(FILTER_WORDS))
    bit_positions = (
        pmod(F.hash(lit(seed), key), lit(64)) for seed in range(FILTER_BITS_PER_KEY)
    )
    bit_mask = reduce(
        Column.bitwiseOR,
        (
            call_function("shiftleft", lit(1).cast("bigint"), position)
            for position in bit_positions
        ),
    )
    key_counts_df = (
        df.select(key, spark_partition_id().alias("_task"))
        .groupBy(key)
        .agg(count("*").alias("_rows"), F.min("_task").alias("_task"))
    )
    is_duplicate = col("_rows") > 1
    file_keys = (
        {}
        if part is None
        else {
            "part": when(~is_duplicate, part),
            "task": when(~is_duplicate, col("_task")),
        }
    )
    groups = key_counts_df.groupBy(
        when(is_duplicate, word_index).alias("_word"), *alias_columns(file_keys)
    )
    summary_df = materialize(
        groups.agg(
            bit_or(when(is_duplicate, bit_mask)).alias("_bits"),
            count("*").alias("count"),
        )
    )
    bloom_filter_df = summary_df.where(all_not_null("_word")).select("_word", "_bits")

    probed_df = df.join(broadcast(bloom_filter_df), word_index == col("_word"), "left")
    is_unique = all_not_null(ROW_ORDER) & ~col("_bits").bitwiseAND(bit_mask).eqNullSafe(
        bit_mask
    )
    unique_df = probed_df.where(is_unique).drop(*bloom_filter_df.columns)
    possible_duplicates_df = probed_df.where(~is_unique).drop(*bloom_filter_df.columns)
    return VersionSplit(
        unique_df,
        possible_duplicates_df,
        summary_df.where(~all_not_null("_word")).select(*file_keys, "count"),
    )


def aggregate_with_subtotals(
    df: DataFrame, labels: Mapping[str, str], **aggregates: Column
) -> DataFrame:
    """Aggregate over a cube of the label columns, showing rolled-up labels as ``ALL``.

    ``labels`` maps each column to a short name. ``grain`` concatenates the short names of a row's
    grouping columns, or is ``total`` for the grand total.
    """
    grain = concat_ws(
        "_",
        *(
            when(grouping(column) == 0, short_name)
            for column, short_name in labels.items()
        )
    )
    display_labels = {
        column: when(grouping(column) == 1, ALL).otherwise(col(column))
        for column in labels
    }
    dimensions = struct(
        when(grain == "", "total").otherwise(grain).alias("grain"),
        *alias_columns(display_labels)
    )
    return (
        df.cube(*labels)
        .agg(dimensions.alias("_heading"), *alias_columns(aggregates))
        .select("_heading.*", *aggregates)
    )


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Cap the partition count without a shuffle, keeping enough partitions to use the whole cluster.

    A single task merges one partial sketch per partition into the table-wide sketch. With one
    partition per file block, that task would read terabytes.
    """
    return df.coalesce(
        max(df.sparkSession.sparkContext.defaultParallelism, MIN_SKETCH_TASKS)
    )


def report_row_number(*order_by: ColumnOrName, within: Sequence[str] = ()) -> Column:
    """Return 1-based row numbers for an aggregated report.

    Intended for small tables with one row per clinic, channel or other label. For tables that grow with
    the data, use :func:`clinicmart.operators.ordering.add_global_row_number`.
    """
    return (
        row_number().over(Window.partitionBy(*within).orderBy(*order_by)).cast("bigint")
    )


def label_distribution(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute the frequency distributions of the given categorical columns in one pass.

    Returns one row per ``dimension`` (column name) and non-null ``label``, with ``n_rows``, its
    ``share_pct`` of all rows (including null labels), and ``sort_pos`` by descending frequency.
    If ``df`` is pre-aggregated, ``weight`` names the column holding the underlying row counts.
    """
    weight_columns = [] if weight is None else [weight]
    strings_df = df.select(
        *weight_columns, *(col(name).cast("string") for name in columns)
    )
    unpivoted_df = strings_df.unpivot(weight_columns, columns, "dimension", "label")
    counts_df = unpivoted_df.groupBy("dimension", "label").agg(
        count_rows(weight).alias("n_rows")
    )
    total = F.sum("n_rows").over(Window.partitionBy("dimension"))
    return (
        counts_df.withColumn("share_pct", safe_divide("n_rows", total) * 100)
        .where(all_not_null("label"))
        .withColumn(
            "sort_pos", report_row_number(desc("n_rows"), "label", within=["dimension"])
        )
    )
