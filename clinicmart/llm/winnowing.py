"""Benchmark decontamination by winnowing.

A window's fingerprint is the minimum hash of its word k-grams (Schleimer, Wilkerson and Aiken,
"Winnowing: local algorithms for document fingerprinting", 2003). Identical windows have identical
fingerprints, so joining the corpus and benchmark on fingerprint finds every shared window. Each
fingerprint is stored with its context words, which are compared directly to verify and extend a match.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    array_sort,
    bit_or,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    inline,
    sequence,
    zip_with,
)

from clinicmart.llm import arrays
from clinicmart.llm.tasks import (
    Columns,
    select_documents,
    map_chunks,
    deduplicate_by_id,
    skewed_join,
    store,
)
from clinicmart.llm.texts import Texts, Words
from clinicmart.operators.joins import broadcast_if_small

WINDOW_WORDS = 10
GRAM_WORDS = 7
MAX_BLOOM_FILTER_CELLS = 2**22

_FINGERPRINTS_SCHEMA = "array<struct<span int, fingerprint bigint, start int, before array<string>, onward array<string>>>"
_PROBE_SHIFTS = (40, 46, 52, 58)


def find_contamination(
    df: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    gram: int = GRAM_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``n_words``, zero-based match positions (``hit_words``) and matching ``item_ids`` per ``doc_id``.

    ``benchmark`` has columns ``item_id`` and ``text``. A word matches if it is part of ``window_size``
    consecutive words shared with an item; shorter items must match in full. ``gram`` only affects performance.

    Null and empty texts have no words and never match. Items with a null id still match but are omitted
    from ``item_ids``, and duplicate items count once. Documents with a null id are dropped; duplicate ids keep
    the lexicographically greatest text. Other columns are ignored, and an empty benchmark yields no matches.
    """
    documents_df = deduplicate_by_id(
        select_documents(df, id_column, text_column), "doc_id", "text"
    )
    word_counts_df, matches_df = _find_matching_spans(
        documents_df, benchmark, window_size, gram
    )
    doc_matches_df = matches_df.groupBy("doc_id").agg(
        array_sort(
            array_distinct(flatten(collect_set(sequence("first", "last"))))
        ).alias("hit_words"),
        array_sort(collect_set("item_id")).alias("item_ids"),
    )
    match_columns = (
        coalesce(name, array()).alias(name) for name in ("hit_words", "item_ids")
    )
    return word_counts_df.join(doc_matches_df, "doc_id", "left").select(
        "doc_id", "n_words", *match_columns
    )


def drop_contaminated(
    df: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    gram: int = GRAM_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate by id and keep rows where :func:`find_contamination` finds no match, preserving all columns."""
    df = deduplicate_by_id(df, id_column, text_column)
    _, matches_df = _find_matching_spans(
        select_documents(df, id_column, text_column), benchmark, window_size, gram
    )
    contaminated_df = store(matches_df.select("doc_id").distinct())
    return df.join(
        broadcast_if_small(contaminated_df),
        df[id_column] == contaminated_df["doc_id"],
        "left_anti",
    )


@dataclass(frozen=True)
class _BloomFilter:
    """A bounded-size Bloom filter that drops most non-matching fingerprints before the shuffle."""

    cells: np.ndarray

    @classmethod
    def of(cls, fingerprints_df: DataFrame, num_fingerprints: int) -> _BloomFilter:
        num_cells = min(1 << num_fingerprints.bit_length(), MAX_BLOOM_FILTER_CELLS)
        bit_mask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))"
                for shift in _PROBE_SHIFTS
            )
        )
        by_cell = fingerprints_df.groupBy(
            col("fingerprint").bitwiseAND(num_cells - 1).alias("cell")
        )
        nonzero_cells = by_cell.agg(bit_or(bit_mask).alias("bits")).toArrow()
        cells = np.zeros(num_cells, np.int64)
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return cls(cells)

    def may_hold(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the indices of the fingerprints that the filter might contain."""
        candidates = np.arange(len(fingerprints))
        cells = self.cells[fingerprints & (len(self.cells) - 1)]
        for shift in _PROBE_SHIFTS:
            candidates = candidates[
                cells[candidates] >> (fingerprints[candidates] >> shift & 63) & 1 == 1
            ]
        return candidates


def _find_matching_spans(
    documents_df: DataFrame, benchmark: DataFrame, window_size: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Return document word counts, and the ``first`` and ``last`` word positions of each span matching an item."""
    items_df = benchmark.select("item_id", col("text").cast("string"))
    item_schema = f"item_id {items_df.schema['item_id'].dataType.simpleString()}, marks {_FINGERPRINTS_SCHEMA}"
    fingerprinted_items_df = map_chunks(
        items_df, partial(_fingerprint_benchmark_items, window_size, gram), item_schema
    )
    item_index_df = store(
        fingerprinted_items_df.select("item_id", inline("marks")).drop("start")
    )
    counts_by_span = dict(item_index_df.groupBy("span").count().collect())
    bloom_filter = documents_df.sparkSession.sparkContext.broadcast(
        _BloomFilter.of(item_index_df, sum(counts_by_span.values()))
    )

    fingerprint_batch = partial(
        _fingerprint_documents,
        sorted({window_size, *counts_by_span}),
        gram,
        bloom_filter,
    )
    fingerprinted_docs_df = store(
        map_chunks(
            documents_df,
            fingerprint_batch,
            f"doc_id bigint, n_words bigint, marks {_FINGERPRINTS_SCHEMA}",
        )
    )
    item_index_df = item_index_df.withColumnsRenamed(
        {"before": "item_before", "onward": "item_onward"}
    )
    candidates_df = skewed_join(
        fingerprinted_docs_df.select("doc_id", inline("marks")),
        item_index_df,
        ["span", "fingerprint"],
        ["doc_id"],
    )
    match_start = col("start") - _common_prefix_length("before", "item_before")
    match_end = col("start") + _common_prefix_length("onward", "item_onward") - 1
    extended_df = candidates_df.select(
        "doc_id", "item_id", "span", match_start.alias("first"), match_end.alias("last")
    )
    return fingerprinted_docs_df.drop("marks"), extended_df.where(
        col("last") - col("first") + 1 >= col("span")
    )


def _common_prefix_length(left_column: str, right_column: str) -> Column:
    """Return the length of the common prefix of two word-array columns."""
    is_equal = zip_with(
        left_column,
        right_column,
        lambda left_word, right_word: left_word.eqNullSafe(right_word),
    )
    return array_position(array_append(is_equal, False), False).cast("int") - 1


def _fingerprint_benchmark_items(
    window_size: int, gram: int, batch: pa.RecordBatch
) -> Columns:
    words = Words.of(Texts.of(batch["text"]))
    item_spans = np.minimum(words.counts, window_size)
    span_fingerprints = [
        (span, *_winnow(words, span, gram, item_spans == span))
        for span in range(1, window_size + 1)
    ]
    return [
        batch["item_id"],
        _build_fingerprints_with_context(words, gram, span_fingerprints),
    ]


def _fingerprint_documents(
    spans: Sequence[int], gram: int, bloom_filter: Broadcast, batch: pa.RecordBatch
) -> Columns:
    words = Words.of(Texts.of(batch["text"]))
    span_fingerprints = []
    for span in spans:
        starts, fingerprints = _winnow(words, span, gram, words.counts >= span)
        candidates = bloom_filter.value.may_hold(fingerprints)
        span_fingerprints.append((span, starts[candidates], fingerprints[candidates]))
    return [
        batch["doc_id"],
        words.counts,
        _build_fingerprints_with_context(words, gram, span_fingerprints),
    ]


def _winnow(
    words: Words, span: int, gram: int, text_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and hash of the minimum-hash k-gram in each ``span``-word window of the selected texts."""
    ngram_size = min(gram, span)
    hashes = arrays.ngram_hashes(words.hashes, ngram_size)
    window_starts = arrays.ranges(
        words.offsets[:-1][text_mask], words.counts[text_mask] - span + 1
    )
    min_positions = arrays.sliding_argmin(hashes, span - ngram_size + 1)[window_starts]
    starts = min_positions[arrays.run_offsets(min_positions)[:-1]]
    return starts, hashes[starts].view(np.int64)


def _build_fingerprints_with_context(
    words: Words,
    gram: int,
    span_fingerprints: Sequence[tuple[int, np.ndarray, np.ndarray]],
) -> pa.Array:
    """Return each text's fingerprints with the words of all enclosing windows. ``before`` is in reverse order."""
    spans, starts, fingerprints = zip(*span_fingerprints, strict=True)
    order = np.argsort(np.concatenate(starts))
    spans = np.repeat(spans, [len(span_starts) for span_starts in starts])[order]
    starts, fingerprints = (
        np.concatenate(starts)[order],
        np.concatenate(fingerprints)[order],
    )

    text_indices = arrays.segment_ids_at(words.offsets, starts)
    relative_starts = starts - words.offsets[text_indices]
    left_lengths = np.minimum(np.maximum(spans - gram, 0), relative_starts)
    right_lengths = np.minimum(spans, words.offsets[text_indices + 1] - starts)
    fields = {
        "span": spans.astype(np.int32),
        "fingerprint": fingerprints,
        "start": relative_starts.astype(np.int32),
        "before": arrays.to_list_array(
            words.strings(-arrays.ranges(1 - starts, left_lengths)),
            arrays.lengths_to_offsets(left_lengths),
        ),
        "onward": arrays.to_list_array(
            words.strings(arrays.ranges(starts, right_lengths)),
            arrays.lengths_to_offsets(right_lengths),
        ),
    }
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return arrays.to_list_array(structs, np.searchsorted(starts, words.offsets))
