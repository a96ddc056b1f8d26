"""Skew-tolerant window functions: row numbers, running sums, lag and lead for groups of any size.

A standard window processes each group in one task, which fails when the group is the whole table or a hot
key, such as a shared account with a third of all rows. This module splits large groups into consecutive
slices and windows each slice independently. Carry-over values, such as the sum of the preceding slices,
are aggregated separately and broadcast. They take one row per slice, and sampling bounds the slice count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    get,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from clinicmart.functions.base import (
    ColumnOrName,
    alias_columns,
    as_column,
    literal_array,
)
from clinicmart.operators.joins import join_null_safe
from clinicmart.operators.slicing import SLICE, slice_hot_groups
from clinicmart.runtime.scratch import checkpoint

# monotonically_increasing_id stores the row's position within its partition in the lower 33 bits.
_POSITION_MASK = 2**33 - 1

_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed for per-slice evaluation.

    ``within_slice`` computes the local value within the row's slice. ``slice_summary`` aggregates a slice,
    given the sort key, and ``across_slices`` derives each slice's carry-over value from the group's summaries.
    ``combine`` merges the local and carry-over values; the latter is null if there is nothing to carry over.
    """

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> SlicedWindowFunction:
    """Compute the group's cumulative sum through the current row, treating null as 0."""
    value = coalesce(as_column(value), lit(0))
    return SlicedWindowFunction(
        within_slice=lambda window: F.sum(value).over(
            window.rowsBetween(*_RUNNING_FRAME)
        ),
        slice_summary=lambda _: F.sum(value),
        across_slices=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=lambda local, carry: local + coalesce(carry, lit(0)),
    )


def row_number() -> SlicedWindowFunction:
    """Compute the 1-based row number within the group, as a bigint."""
    return running_sum(lit(1))


def group_sum(value: ColumnOrName) -> SlicedWindowFunction:
    """Compute the sum over the whole group."""
    return SlicedWindowFunction(
        within_slice=lambda window: F.sum(value).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        slice_summary=lambda _: F.sum(value),
        across_slices=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        combine=lambda local, carry: coalesce(carry, local),
    )


def preceding_max(value: ColumnOrName) -> SlicedWindowFunction:
    """Compute the maximum over the group's preceding rows, or null for its first row."""
    return SlicedWindowFunction(
        within_slice=lambda window: F.max(value).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        slice_summary=lambda _: F.max(value),
        across_slices=lambda summary, window: F.max(summary).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=greatest,
    )


def lag_columns(*columns: str) -> SlicedWindowFunction:
    """Return ``columns`` from the previous row as a struct, or null for the group's first row."""
    value = struct(*columns)
    return SlicedWindowFunction(
        within_slice=lambda window: lag(value).over(window),
        slice_summary=lambda sort_key: max_by(value, sort_key),
        across_slices=lambda summary, window: lag(summary).over(window),
        combine=coalesce,
    )


def lead_columns(*columns: str) -> SlicedWindowFunction:
    """Return ``columns`` from the next row as a struct, or null for the group's last row."""
    value = struct(*columns)
    return SlicedWindowFunction(
        within_slice=lambda window: lead(value).over(window),
        slice_summary=lambda sort_key: min_by(value, sort_key),
        across_slices=lambda summary, window: lead(summary).over(window),
        combine=coalesce,
    )


def last_non_null(value: Column) -> SlicedWindowFunction:
    """Forward-fill with the last non-null value up to and including the current row."""
    return SlicedWindowFunction(
        within_slice=lambda window: last(value, ignorenulls=True).over(
            window.rowsBetween(*_RUNNING_FRAME)
        ),
        slice_summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        across_slices=lambda summary, window: last(summary, ignorenulls=True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=coalesce,
    )


@dataclass(frozen=True)
class OrderedRows:
    """A DataFrame with a fixed row order within each group. All operations share one shuffle and one sort."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_cut: Column | None

    @classmethod
    def of(
        cls, df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> OrderedRows:
        """Order each group ascending, nulls first. ``order_by`` must uniquely identify rows within a group.

        In addition to the main pass, ``df`` is scanned for a sample and for its large groups. Spark pushes both
        filters down through a ``distinct``, but the result of an expensive aggregation should be materialized.
        """
        sliced_df, is_sliced = slice_hot_groups(df, partition_by, order_by)
        return cls(sliced_df, partition_by, order_by, is_sliced)

    def add(self, **window_funcs: SlicedWindowFunction) -> OrderedRows:
        """Add one column per window function. Later calls can reference columns added by earlier ones."""
        slice_window = Window.partitionBy(*self.keys, SLICE).orderBy(*self.order)
        local_df = self.sliced.withColumns(
            {
                name: func.within_slice(slice_window)
                for name, func in window_funcs.items()
            }
        )
        if self.is_cut is None:
            return replace(self, sliced=local_df)
        joined_df = join_null_safe(
            local_df, broadcast(self._owed(window_funcs)), [*self.keys, SLICE]
        )
        combined_columns = {
            name: func.combine(col(name), col("_owed")[name])
            for name, func in window_funcs.items()
        }
        return replace(
            self, sliced=joined_df.withColumns(combined_columns).drop("_owed")
        )

    def where(self, condition: Column) -> OrderedRows:
        """Filter rows, preserving their order. Subsequent window functions only see the remaining rows."""
        return replace(self, sliced=self.sliced.where(condition))

    def rows(self) -> DataFrame:
        """Return the DataFrame with all window columns added so far."""
        return self.sliced.drop(SLICE)

    def _owed(self, window_funcs: dict[str, SlicedWindowFunction]) -> DataFrame:
        summary_columns = {
            name: func.slice_summary(struct(*self.order))
            for name, func in window_funcs.items()
        }
        summaries_df = (
            self.sliced.where(self.is_cut)
            .groupBy(*self.keys, SLICE)
            .agg(*alias_columns(summary_columns))
        )
        group_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        carry_columns = {
            name: func.across_slices(col(name), group_window)
            for name, func in window_funcs.items()
        }
        return summaries_df.select(
            *self.keys, SLICE, struct(*alias_columns(carry_columns)).alias("_owed")
        )


def add_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_column: str
) -> DataFrame:
    """Sort globally and add consecutive 1-based row numbers. The result preserves the sort order.

    Each row number is the row's position within its partition plus the row count of all preceding partitions.
    Spark resamples the range partition bounds for each action, so the sorted rows are checkpointed first.
    """
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {SLICE: spark_partition_id(), output_column: position}
        )
    )
    partition_sizes = dict(sorted_df.groupBy(SLICE).count().collect())
    partition_offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    partition_offset = get(literal_array(list(partition_offsets), "bigint"), col(SLICE))
    return sorted_df.withColumn(
        output_column, partition_offset + col(output_column)
    ).drop(SLICE)
