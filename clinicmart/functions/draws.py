"""Deterministic, hash-based random sampling.

Each draw is a hash of a seed, a salt and a key. It is unaffected by row order, partitioning,
other rows or task retries, and draws with different salts are independent.
"""

import math
from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    conv,
    cos,
    lit,
    log,
    md5,
    regexp_replace,
    shiftrightunsigned,
    sqrt,
    substring,
    xxhash64,
)

from clinicmart.functions.base import ColumnOrName, as_column, first_match

DEFAULT_SEED = 42
HASH_BUCKETS = 100_000
RANDOM_DRAW_BITS = 40
MAX_RANDOM_DRAW = 2**RANDOM_DRAW_BITS


def key_to_string(key: ColumnOrName, as_float: bool = False) -> Column:
    """Convert a key to a string for hashing, using ``nan`` for null.

    ``as_float`` formats integers like ``1.0`` to preserve assignments made from ids that were read as floats.
    """
    text = as_column(key).cast("string")
    return coalesce(
        regexp_replace(text, r"^-?[0-9]++\z", "$0.0") if as_float else text, lit("nan")
    )


def hash_bucket(text: ColumnOrName) -> Column:
    """Return the MD5 of the text, as an unsigned 128-bit integer, modulo :data:`HASH_BUCKETS`.

    Spark has no 128-bit integer type, so the digest is split into three chunks and each is multiplied by
    its place value modulo the bucket count.
    """
    digest = md5(as_column(text))
    terms = (
        conv(substring(digest, start + 1, end - start), 16, 10).cast("bigint")
        * pow(16, 32 - end, HASH_BUCKETS)
        for start, end in ((0, 10), (10, 21), (21, 32))
    )
    return (sum(terms) % HASH_BUCKETS).cast("int")


def random_draw(key: ColumnOrName, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Sample a uniform integer from 1 to :data:`MAX_RANDOM_DRAW`, inclusive."""
    hashed = xxhash64(lit(f"{seed}:{salt}"), as_column(key))
    return shiftrightunsigned(hashed, 64 - RANDOM_DRAW_BITS) + 1


def uniform(key: ColumnOrName, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Sample a uniform double from the open interval (0, 1)."""
    return (random_draw(key, salt, seed) - 0.5) / MAX_RANDOM_DRAW


def uniform_int(
    key: ColumnOrName, salt: str, low: int, high: int, seed: int = DEFAULT_SEED
) -> Column:
    """Sample a uniform integer from ``low`` to ``high``, inclusive."""
    return (random_draw(key, salt, seed) % (high - low + 1) + low).cast("int")


def standard_normal(key: ColumnOrName, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform (1958)."""
    radius = sqrt(-2 * log(uniform(key, f"{salt} radius", seed)))
    return radius * cos(2 * math.pi * uniform(key, f"{salt} angle", seed))


def weighted_choice(
    draw: ColumnOrName, weights: Mapping[object, float], scale: int
) -> Column:
    """Select the first item whose normalized cumulative weight is at least ``draw / scale``.

    Intended for short, hard-coded lists. Thresholds are computed with exact fractions, so rounding
    error never assigns a draw on a boundary to the next item.
    """
    cumulative_weights = list(
        accumulate(Fraction(str(weight)) for weight in weights.values())
    )
    upper_bounds = [
        int(weight * scale / cumulative_weights[-1]) for weight in cumulative_weights
    ]
    return first_match(
        (as_column(draw) <= bound, item)
        for bound, item in zip(upper_bounds, weights, strict=True)
    )
