"""Detection of hot keys that would skew a shuffle, using a sample of bounded size."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    min_by,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from clinicmart.functions.base import ColumnOrName, first_match

SAMPLE_STRIDE = 128
SAMPLES_PER_PARTITION = 16
MAX_SAMPLES = 50_000
MIN_SAMPLES_OF_HOT_KEY = 3
ALWAYS_HOT_SHARE = 1 / 16

_MICROSECOND_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class HotKeys:
    """A table's hot keys, identified by hash, with the sort keys of their sampled rows.

    The samples are constants, so expressions derived from them are deterministic across task retries.
    """

    key_hash: Column
    samples: dict[int, list[str]]

    def __bool__(self) -> bool:
        return bool(self.samples)

    @cached_property
    def is_hot(self) -> Column:
        """Whether a row has a hot key."""
        return self.key_hash.isin(list(self.samples))

    def splits(self) -> Column:
        """Return the number of salt buckets for a row's key: about one per sample for a hot key, otherwise one.

        Counts are rounded up to powers of two, so each row needs only a few hash set lookups however many keys are hot.
        """
        tiers = defaultdict(list)
        for key, key_samples in self.samples.items():
            tiers[1 << (len(key_samples) - 1).bit_length()].append(key)
        num_splits = first_match(
            (self.key_hash.isin(keys), size)
            for size, keys in sorted(tiers.items(), reverse=True)
        )
        return when(self.is_hot, num_splits).otherwise(1)


def build_sort_key(keys: Sequence[str], id_cols: Sequence[str]) -> Column:
    """Build a struct that sorts rows by key hash and then by ``id_cols``."""
    id_fields = (col(name).alias(f"id_{index}") for index, name in enumerate(id_cols))
    return struct(_hash_keys(keys).alias("key"), *id_fields)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], id_cols: Sequence[str]
) -> HotKeys:
    """Detect hot keys from a single-pass sample. ``id_cols`` must be unique within a key; null is a valid key.

    Rows are downsampled by hash and assigned to at most :data:`MAX_SAMPLES` buckets, keeping one row per
    bucket. Each sample is the row's :func:`build_sort_key` value as JSON, listed in ascending order.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(num_partitions * SAMPLES_PER_PARTITION, MAX_SAMPLES)
    row_hash = xxhash64("place")
    candidates = df.select(build_sort_key(keys, id_cols).alias("place")).where(
        row_hash % SAMPLE_STRIDE == 0
    )
    sampled = candidates.groupBy(pmod(F.hash(row_hash), lit(num_buckets))).agg(
        min_by("place", row_hash).alias("place")
    )

    samples = defaultdict(list)
    for key, sort_key in (
        sampled.orderBy("place")
        .select("place.key", to_json("place", _MICROSECOND_FORMAT_OPTIONS))
        .take(num_buckets)
    ):
        samples[key].append(sort_key)
    # Hashes depend on the data type, so cast the keys of any other table to this table's types before hashing.
    key_hash = _hash_keys(
        [col(key).try_cast(df.schema[key].dataType.simpleString()) for key in keys]
    )
    threshold = _hot_key_sample_threshold(
        sum(map(len, samples.values())), num_partitions
    )
    return HotKeys(
        key_hash,
        {
            key: key_samples
            for key, key_samples in samples.items()
            if len(key_samples) >= threshold
        },
    )


def _hot_key_sample_threshold(num_samples: int, num_partitions: int) -> float:
    """Return the sample count at which a key is hot: twice the per-partition mean, plus a margin for sampling noise."""
    mean_per_partition = num_samples / num_partitions
    threshold = (
        2 * mean_per_partition
        + 4 * math.sqrt(mean_per_partition)
        + MIN_SAMPLES_OF_HOT_KEY
    )
    return max(min(threshold, num_samples * ALWAYS_HOT_SHARE), MIN_SAMPLES_OF_HOT_KEY)


def _hash_keys(keys: Sequence[ColumnOrName]) -> Column:
    return xxhash64(lit(0), *keys)
