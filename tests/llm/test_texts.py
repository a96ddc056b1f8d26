"""Tests for the text, array and task helpers shared by all operators."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clinicmart.llm import arrays
from clinicmart.llm.tasks import deduplicate_by_id, sum_arrays
from clinicmart.llm.texts import Texts, Words, chunk_slices
from tests.llm.support import documents

TEXTS = st.lists(st.none() | st.text("abAB1 _\né語\0", max_size=40), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_match_reference_regex_and_hash_by_content(texts):
    words = Words.of(Texts.of(pa.array(["skipped", *texts], pa.string())[1:]))
    expected = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        for text in texts
    ]
    all_words = [word for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert words.strings().to_pylist() == all_words
    assert (
        len(set(zip(all_words, words.hashes.tolist())))
        == len(set(all_words))
        == len(set(words.hashes.tolist()))
    )


def test_long_words_are_hashed_without_truncation():
    words = Words.of(Texts.of(pa.array(["x" * 500 + "a", "x" * 500 + "b", "x" * 501])))
    assert len(set(words.hashes.tolist())) == 3


def test_chunks_cover_all_rows_without_splitting_texts():
    texts = pa.array(["a" * 30, None, "b" * 5, "", "c" * 6, "d"])
    chunks = [texts[chunk].to_pylist() for chunk in chunk_slices(texts, 10)]
    assert len(chunks) > 1 and sum(chunks, []) == texts.to_pylist()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 9))
def test_sliding_argmin_returns_leftmost_minimum(values, width):
    actual = arrays.sliding_argmin(np.array(values, np.uint64) << np.uint64(32), width)
    window_starts = range(len(values) - width + 1)
    assert actual.tolist() == [
        values.index(min(values[start : start + width]), start)
        for start in window_starts
    ]


def test_sum_arrays_aggregates_across_partitions(spark):
    def compute_partial_sums(batches):
        return (
            np.array([len(batch), batch["id"].to_numpy().sum()]) for batch in batches
        )

    assert sum_arrays(
        spark.range(0, 100, 1, 7), compute_partial_sums, (2,)
    ).tolist() == [100, 4950]


def test_deduplicate_by_id_keeps_max_row_per_id(spark):
    df = documents(
        spark,
        [(1, "a"), (1, "b"), (1, None), (2, None), (None, "c")],
        "id",
        "row",
        "count",
    )
    assert sorted(deduplicate_by_id(df, "doc_id", "text").collect()) == [
        (1, "b", "id", "row", "count"),
        (2, None, "id", "row", "count"),
    ]
