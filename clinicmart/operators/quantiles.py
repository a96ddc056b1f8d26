"""Exact quantiles and equal-frequency binning without collecting a column into a single task.

Spark's ``percentile`` holds a group's distinct values in one task's memory, and ``ntile`` needs
the whole table in one task.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    row_number,
    when,
)

from clinicmart.functions.base import alias_columns
from clinicmart.operators.columns import stack_columns
from clinicmart.operators.grouping import coalesce_for_sketching
from clinicmart.operators.joins import broadcast_if_small, join_null_safe
from clinicmart.operators.ordering import OrderedRows, running_sum
from clinicmart.operators.slicing import SLICE, slice_hot_groups
from clinicmart.runtime.literals import create_literal_table
from clinicmart.runtime.scratch import materialize

# The sketch's rank error is at most 1 / SKETCH_ACCURACY of the group size.
SKETCH_ACCURACY = 2000


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    **extra_aggs: Column,
) -> DataFrame:
    """Return the non-null count ``n``, the named quantiles and any ``extra_aggs`` for each group.

    Groups with only null values are omitted. Quantile ``p`` is linearly interpolated at zero-based
    position ``p * (n - 1)`` of the sorted values. The first pass brackets each quantile with a sketch.
    The second builds a histogram, so only the distinct values inside the brackets are sorted.
    """
    value = col(value_col).cast("double")
    non_null = df.where(value.isNotNull())
    brackets = quantile_brackets(value, quantiles.values()).alias("_brackets")
    group_stats = materialize(
        non_null.groupBy(*keys).agg(
            count("*").alias("n"), brackets, *alias_columns(extra_aggs)
        )
    )

    bracketed = join_null_safe(
        non_null.select(*keys, value_col),
        broadcast_if_small(group_stats.drop(*extra_aggs)),
        keys,
        "inner",
    )
    candidate = snap_to_brackets(value, col("_brackets"), len(quantiles)).alias(
        value_col
    )
    histogram = materialize(
        bracketed.groupBy(*keys, "n", candidate).agg(count("*").alias("_copies"))
    )
    ranked = (
        OrderedRows.of(histogram, keys, [value_col])
        .add(_through=running_sum("_copies"))
        .rows()
    )

    def value_at(position: Column) -> Column:
        return F.min(when(col("_through") > position, value))

    def interpolate_quantile(probability: float) -> Column:
        position = probability * (col("n") - 1)
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    result = ranked.groupBy(*keys, "n").agg(
        *(interpolate_quantile(p).alias(name) for name, p in quantiles.items())
    )
    return (
        join_null_safe(
            result, broadcast_if_small(group_stats.select(*keys, *extra_aggs)), keys
        )
        if extra_aggs
        else result
    )


def quantile_brackets(value: Column, probabilities: Iterable[float]) -> Column:
    """Build an aggregate that returns a lower and an upper bound for each quantile, in ascending quantile order."""
    margin = 3 / SKETCH_ACCURACY
    bound_probabilities = [
        min(max(p + offset, 0.0), 1.0)
        for p in sorted(probabilities)
        for offset in (-margin, margin)
    ]
    # In a small group the margin is less than one row, so use the full min-to-max range instead.
    full_range = array(*(F.min(value), F.max(value)) * (len(bound_probabilities) // 2))
    approx_bounds = percentile_approx(value, bound_probabilities, SKETCH_ACCURACY)
    return when(count("*") > SKETCH_ACCURACY, approx_bounds).otherwise(full_range)


def snap_to_brackets(value: Column, brackets: Column, num_brackets: int) -> Column:
    """Clamp a value outside all brackets to an adjacent bracket bound. This leaves the quantiles unchanged."""
    clamped = (
        when(value >= brackets[2 * i], least(value, brackets[2 * i + 1]))
        for i in range(num_brackets)
    )
    return greatest(brackets[0], *clamped)


def rank_bins(
    df: DataFrame, metrics: Sequence[str], tie_break: str, num_bins: int = 4
) -> dict[str, Column]:
    """Return an expression per metric that assigns the rows of ``df`` to equal-frequency bins, numbered from 1.

    Non-null values are ranked in ascending order, with ties broken by the unique column ``tie_break``.
    The ranks are split at their interpolated quantiles: six rows get 1, 1, 2, 3, 4, 4. If there is only
    one value, it gets the upper middle bin.

    Only the last row of each bin is needed as a boundary. Values are therefore counted per slice, only slices
    containing a boundary row are sorted, and no ranks are joined back. ``df`` is scanned three times.
    """
    values = stack_columns(
        df, "_metric", "_value", {m: col(m).cast("double") for m in metrics}, tie_break
    )
    sliced = slice_hot_groups(values, ["_metric"], ["_value", tie_break]).rows
    slice_sizes = {metric: {} for metric in metrics}
    for metric, slice_id, size in sliced.groupBy("_metric", SLICE).count().collect():
        slice_sizes[metric][slice_id] = size

    positions = [
        (metric, *position)
        for metric in metrics
        for position in _locate_bin_boundaries(slice_sizes[metric], num_bins)
    ]
    positions_df = create_literal_table(
        df.sparkSession, set(positions), f"_metric string, {SLICE} int, _rank bigint"
    )
    rank = row_number().over(
        Window.partitionBy(*positions_df.columns).orderBy("_value", tie_break)
    )
    boundary_rows = (
        join_null_safe(sliced, broadcast(positions_df), ["_metric", SLICE], "inner")
        .select(
            *positions_df.columns,
            "_value",
            tie_break,
            (rank == col("_rank")).alias("_closes"),
        )
        .where("_closes")
    )
    boundaries = {row[:3]: row[3:5] for row in boundary_rows.collect()}

    def assign_bin(metric: str) -> Column:
        value = col(metric).cast("double")
        cut_points = (
            boundaries[position] for position in positions if position[0] == metric
        )
        above_cut = (
            ((value > cut) | ((value == cut) & (col(tie_break) > tie))).cast("int")
            for cut, tie in cut_points
        )
        has_single_value = sum(slice_sizes[metric].values()) == 1
        return when(
            value.isNotNull(),
            lit(num_bins // 2 + 1) if has_single_value else sum(above_cut, lit(1)),
        )

    return {metric: assign_bin(metric) for metric in metrics}


def _locate_bin_boundaries(
    slice_sizes: Mapping[int, int], num_bins: int
) -> Iterator[tuple[int, int]]:
    """Yield the slice ID and within-slice rank of each bin's last row, excluding the final bin."""
    slice_ids = sorted(slice_sizes)
    offsets = list(
        accumulate((slice_sizes[slice_id] for slice_id in slice_ids), initial=0)
    )
    for bin_number in range(1, num_bins) if slice_ids else ():
        rank = bin_number * (offsets[-1] - 1) // num_bins + 1
        index = bisect_left(offsets, rank) - 1
        yield slice_ids[index], rank - offsets[index]


def approximate_bins(
    df: DataFrame, metrics: Sequence[str], num_bins: int = 4, accuracy: int = 2000
) -> dict[str, Column]:
    """Approximate :func:`rank_bins` in a single pass without sorting. Equal values always share a bin.

    A value's bin is 1 plus the number of cut points strictly below it. Each cut point has a relative
    rank error of at most ``1 / accuracy``.
    """
    probabilities = [bin_number / num_bins for bin_number in range(1, num_bins)]
    cut_points = (
        coalesce_for_sketching(df)
        .agg(*(percentile_approx(m, probabilities, accuracy).alias(m) for m in metrics))
        .first()
    )

    def assign_bin(metric: str) -> Column:
        above_cut = (
            (col(metric) > cut).cast("int") for cut in cut_points[metric] or ()
        )
        return when(col(metric).isNotNull(), sum(above_cut, lit(1)))

    return {metric: assign_bin(metric) for metric in metrics}
