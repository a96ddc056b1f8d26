"""Join helpers that check table size before broadcasting and salt hot keys to avoid skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
)

from clinicmart.functions.base import all_of
from clinicmart.operators.skew import find_hot_keys

MAX_BROADCAST_BYTES = 8 * 2**20
MAX_PARAMETER_ROWS = 10_000


class TooManyRowsError(ValueError):
    """Raised when a parameter table exceeds its row limit."""


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes, without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size is within the limit. Larger tables are left for a shuffle join."""
    return broadcast(df) if estimate_size_bytes(df) <= MAX_BROADCAST_BYTES else df


def collect_parameters(
    df: DataFrame, description: str, limit: int = MAX_PARAMETER_ROWS
) -> list[Row]:
    """Collect a small parameter table, raising rather than truncating if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise TooManyRowsError(f"Expected at most {limit} {description}")
    return rows


def spread(rows: DataFrame, *id_columns: str) -> DataFrame:
    """Repartition across all cores before a step that multiplies rows, since Spark sizes tasks by input alone."""
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, *id_columns
    )


def cross_join_parameters(
    rows: DataFrame, axis: DataFrame, description: str
) -> DataFrame:
    """Cross join with a small parameter table, such as the marketing channels, without shuffling ``rows``."""
    if axis.limit(MAX_PARAMETER_ROWS + 1).count() > MAX_PARAMETER_ROWS:
        raise TooManyRowsError(f"Expected at most {MAX_PARAMETER_ROWS} {description}")
    parameters = axis.agg(collect_list(struct(*axis.columns))).scalar()
    return rows.select("*", inline(parameters))


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on identically named key columns using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), join_condition, how
    ).drop(*right_aliases.values())


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    id_columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Perform a null-safe left or inner join to a potentially large lookup table, such as one row per patient.

    If the lookup table is within Spark's auto-broadcast threshold, no salting is applied. Otherwise, rows
    with hot keys are salted by ``id_columns``, which must be unique within a key, and only the hot keys'
    rows in ``lookup_df`` are replicated.
    """
    broadcast_threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    hot_keys = estimate_size_bytes(lookup_df) > broadcast_threshold and find_hot_keys(
        rows, join_keys, id_columns
    )
    if not hot_keys:
        return join_null_safe(rows, lookup_df, join_keys, how)

    num_salts = hot_keys.splits()
    salted_df = rows.withColumn("_salt", pmod(F.hash(*id_columns), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return join_null_safe(salted_df, replicated_df, [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def filter_overlapping_period(
    rows: DataFrame, start: Column, end: Column, batch_df: DataFrame, time_column: str
) -> DataFrame:
    """Keep rows whose ``[start, end]`` interval overlaps the range of ``time_column`` in ``batch_df``.

    Apply this to a stored table before joining it with a batch to keep old history out of the shuffle.
    """
    earliest, latest = (
        batch_df.agg(agg_func(time_column)).scalar() for agg_func in (F.min, F.max)
    )
    return rows.where((end >= earliest) & (start <= latest))
