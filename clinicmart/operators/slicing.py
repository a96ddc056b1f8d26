"""Order-preserving salting: large groups are range-partitioned into slices at sampled boundaries."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, get, lit, when

from clinicmart.operators.skew import find_hot_keys, build_sort_key

SLICE = "_slice"

_SORT_KEY = "_place"


class SlicedRows(NamedTuple):
    """The ``rows`` with a :data:`SLICE` column. ``is_cut`` flags rows in split groups, or is None if no group was split."""

    rows: DataFrame
    is_cut: Column | None


def slice_hot_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> SlicedRows:
    """Split each hot group into slices, using its sampled rows as boundaries. All other groups get slice 0.

    Within a group, slice IDs increase with ``order_by``, which sorts ascending with nulls first and
    must be unique within the group.
    """
    hot_keys = find_hot_keys(df, keys, order_by)
    if not hot_keys:
        return SlicedRows(df.withColumn(SLICE, lit(0)), None)
    sort_key = build_sort_key(keys, order_by)
    sort_key_type = df.select(sort_key).schema[0].dataType.simpleString()
    with_sort_key = df.withColumn(
        _SORT_KEY, when(hot_keys.is_hot, sort_key.cast(sort_key_type))
    )
    boundaries = [
        boundary
        for key_samples in hot_keys.samples.values()
        for boundary in key_samples
    ]
    return SlicedRows(
        _assign_slice_ids(with_sort_key, boundaries, sort_key_type), hot_keys.is_hot
    )


def _assign_slice_ids(
    df: DataFrame, boundaries: Sequence[str], sort_key_type: str
) -> DataFrame:
    """Set the slice ID to the number of boundaries at or before the row's sort key, or 0 if the sort key is null.

    This is a binary search, unrolled so that Spark can compile it: each step determines one bit of the ID.
    """
    sliced = df.withColumn(SLICE, lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        midpoints = ",".join(boundaries[2**bit - 1 :: 2 ** (bit + 1)])
        boundary = get(
            from_json(lit(f"[{midpoints}]"), f"array<{sort_key_type}>"), col(SLICE)
        )
        sliced = sliced.withColumn(
            SLICE, col(SLICE) * 2 + when(boundary <= col(_SORT_KEY), 1).otherwise(0)
        )
    return sliced.drop(_SORT_KEY)
