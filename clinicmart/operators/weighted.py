"""Weighted sampling from a table of weights.

Each ``segment`` defines a list of items in ``weight_id`` order. Each ``item`` covers a range of integer
points proportional to its ``weight``. To map a point to its item without a search, the points are also
divided into equal-width cells. Small tables are inlined as array literals indexed by cell; larger ones are
joined on segment and cell. Both strategies select the same items.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    call_function,
    coalesce,
    col,
    explode,
    floor,
    get,
    lag,
    lit,
    nullif,
    shiftright,
)

from clinicmart.functions.base import ColumnOrName, literal_array, number_range
from clinicmart.functions.draws import (
    HASH_BUCKETS,
    MAX_RANDOM_DRAW,
    hash_bucket,
    random_draw,
)
from clinicmart.operators.joins import broadcast_if_small
from clinicmart.runtime.literals import create_literal_table

MAX_CONSTANT_ITEMS = 2000

_CELLS_PER_LIST = 256
_MAX_ITEMS_PER_CELL = 8


def materialize_if_small(weights: DataFrame) -> DataFrame:
    """Collect a small weights table into a literal table, so that later draws in the job do not rescan it."""
    rows = weights.take(MAX_CONSTANT_ITEMS + 1)
    return (
        create_literal_table(weights.sparkSession, rows, weights.schema.toDDL())
        if len(rows) <= MAX_CONSTANT_ITEMS
        else weights
    )


def draw_weighted(
    df: DataFrame,
    weights: DataFrame,
    name: str,
    key: ColumnOrName,
    seed: int,
    segment: Column | None = None,
) -> DataFrame:
    """Add the column ``name`` with a reproducible weighted random item from the row's segment.

    Rows with equal keys get the same draw. Zero-weight items are never selected, and a segment with no
    positive weight yields null. If ``segment`` is omitted, all of ``weights`` is treated as one segment.
    """
    if segment is None:
        weights = weights.withColumn("segment", lit(""))
        segment = lit("")
    return _assign_item_by_point(
        df,
        weights,
        name,
        segment,
        random_draw(key, name, seed),
        MAX_RANDOM_DRAW,
        unweighted_end=None,
    )


def assign_by_hash(
    df: DataFrame, items: DataFrame, name: str, key_string: Column
) -> DataFrame:
    """Add the column ``name`` with the first item whose cumulative weight share reaches the key's MD5 bucket.

    No seed is used, so the assignment is stable across runs, tables and systems.
    """
    weights = items.withColumn("segment", lit(""))
    return _assign_item_by_point(
        df,
        weights,
        name,
        lit(""),
        hash_bucket(key_string),
        HASH_BUCKETS,
        unweighted_end=HASH_BUCKETS,
    )


def _assign_item_by_point(
    df: DataFrame,
    weights: DataFrame,
    name: str,
    segment: Column,
    point: Column,
    scale: int,
    unweighted_end: int | None,
) -> DataFrame:
    """Add the item covering ``point``. In a zero-weight segment, the first item covers points up to ``unweighted_end``."""
    weights = weights.select(
        "weight_id", "segment", "item", col("weight").cast("decimal(20,6)")
    )
    entries = weights.take(MAX_CONSTANT_ITEMS + 1)
    if len(entries) <= MAX_CONSTANT_ITEMS:
        segments, item_by_range_end = _build_range_lookup(
            entries, scale, unweighted_end
        )
        segment_number = array_position(literal_array(segments, "string"), segment)
        if (
            range_index := _find_range_index(
                list(item_by_range_end), segment_number * (scale + 1) + point, scale
            )
        ) is not None:
            item_type = weights.schema["item"].dataType.simpleString()
            return df.withColumn(
                name,
                get(
                    literal_array(list(item_by_range_end.values()), item_type),
                    range_index,
                ),
            )

    ranges = _build_point_ranges(weights, scale, unweighted_end)
    point_col = col("_point")
    in_cell = (col("_segment") == segment) & (col("_cell") == _cell(point_col, scale))
    join_condition = in_cell & point_col.between(col("_first"), col("_last"))
    joined = df.withColumn("_point", point).join(
        broadcast_if_small(ranges), join_condition, "left"
    )
    return joined.withColumn(name, col("_item")).drop("_point", *ranges.columns)


def _build_range_lookup(
    entries: Sequence[Row], scale: int, unweighted_end: int | None
) -> tuple[list[str], dict[int, object]]:
    """Return the segments and the items by range end. Segments take consecutive blocks; block 0 is for unknown segments."""
    entries_by_segment = defaultdict(list)
    item_by_range_end = {scale: None}
    for entry in sorted(entries, key=lambda entry: entry.weight_id):
        entries_by_segment[entry.segment].append(entry)
    for segment_number, group in enumerate(entries_by_segment.values(), start=1):
        offset = segment_number * (scale + 1)
        cum_weights = list(accumulate(Fraction(entry.weight or 0) for entry in group))
        for entry, cum_weight in zip(group, cum_weights, strict=True):
            if (
                range_end := (
                    cum_weight * scale // cum_weights[-1]
                    if cum_weights[-1]
                    else unweighted_end
                )
            ) is not None:
                item_by_range_end.setdefault(offset + range_end, entry.item)
        item_by_range_end.setdefault(offset + scale, None)
    return list(entries_by_segment), item_by_range_end


def _find_range_index(
    range_ends: Sequence[int], point: Column, scale: int
) -> Column | None:
    """Return the index of the first range end at or above ``point``, or None if any cell contains too many range ends."""
    shift = (scale // _CELLS_PER_LIST).bit_length() - 2
    cell_offsets = [
        bisect_left(range_ends, cell << shift)
        for cell in range((range_ends[-1] >> shift) + 2)
    ]
    max_per_cell = max(end - start for start, end in pairwise(cell_offsets))
    if max_per_cell > _MAX_ITEMS_PER_CELL:
        return None
    start_index = get(
        literal_array(cell_offsets, "int"), shiftright(point, shift).cast("int")
    )
    padded_ends = literal_array(
        [*range_ends, *[range_ends[-1]] * max_per_cell], "bigint"
    )
    return sum(
        (
            (point > get(padded_ends, start_index + step)).cast("int")
            for step in range(max_per_cell)
        ),
        start_index,
    )


def _build_point_ranges(
    weights: DataFrame, scale: int, unweighted_end: int | None
) -> DataFrame:
    """Return each item's inclusive range, ``_first`` to ``_last``, with one row per cell that it overlaps."""
    segment_window = Window.partitionBy("segment")
    ordered_window = segment_window.orderBy("weight_id")
    cum_weight, total_weight = (
        F.sum("weight").over(window).cast("decimal(22,6)")
        for window in (ordered_window, segment_window)
    )
    range_end = call_function(
        "div",
        cum_weight * lit(scale).cast("decimal(13,0)"),
        nullif(total_weight, lit(0)),
    )
    ranges = weights.withColumn(
        "_last", coalesce(range_end, lit(unweighted_end))
    ).withColumn("_first", lag("_last", default=-1).over(ordered_window) + 1)
    cells = number_range(_cell(col("_first"), scale), _cell(col("_last"), scale))
    return ranges.select(
        col("segment").alias("_segment"),
        explode(cells).alias("_cell"),
        "_first",
        "_last",
        col("item").alias("_item"),
    )


def _cell(point: Column, scale: int) -> Column:
    return floor(point * _CELLS_PER_LIST / scale)
