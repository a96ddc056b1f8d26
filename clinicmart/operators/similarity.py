"""Fuzzy matching of short strings without an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    overlay,
    sequence,
    xxhash64,
)

from clinicmart.runtime.scratch import materialize


def find_one_edit_pairs(
    df: DataFrame, keys: Sequence[str], text_col: str, other_text_col: str
) -> DataFrame:
    """Return all pairs of strings within a group that have a Levenshtein distance of exactly 1.

    Such strings become equal when at most one character is deleted from each (Bocek, Hunt and Stiller,
    "Fast Similarity Search in Large Dictionaries", 2007), so an equi-join on these deletion variants finds
    every pair. ``df`` must be unique on ``keys`` and ``text_col``. The number of strings sharing a variant
    is then bounded by string length and alphabet size, regardless of group size. Each pair is returned
    once, with its two strings in arbitrary order.
    """
    # Each string explodes into one variant per character, so shuffle only a hash and an ID for each variant.
    texts = materialize(
        df.select(*keys, text_col, monotonically_increasing_id().alias("_number"))
    )
    # Deleting at position length + 1 yields the original string.
    positions = texts.withColumn(
        "_place", explode(sequence(lit(1), length(text_col) + 1))
    )
    variants = positions.select(
        xxhash64(*keys, overlay(text_col, lit(""), "_place", 1)).alias("_variant"),
        "_number",
    )
    candidates = (
        variants.alias("one")
        .join(variants.alias("other").hint("merge"), "_variant")
        .select("one._number", col("other._number").alias("_other"))
        .where(col("_number") < col("_other"))
        .distinct()
    )
    other_texts = texts.withColumnsRenamed(
        {"_number": "_other", text_col: other_text_col}
    )
    text_pairs = candidates.join(texts, "_number").join(other_texts, ["_other", *keys])
    return text_pairs.where(levenshtein(text_col, other_text_col) == 1).select(
        *keys, text_col, other_text_col
    )
