"""Tests for exact substring deduplication, checked against a brute-force sliding window."""

from hashlib import sha256
from itertools import groupby
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clinicmart.llm import queries
from clinicmart.llm.string_merge import FrontCodedStrings, merge_runs
from clinicmart.llm.suffix_dedup import remove_repeated_passages
from tests.llm.support import documents, random_prose
from tests.support import read_stored_rows

STRINGS = st.lists(st.sampled_from([0, 1, 255]), min_size=4, max_size=4)


def expected_removals(rows, length=50):
    seen, expected = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        removed = np.zeros(len(data), bool)
        for start, window in enumerate(windows):
            if window in seen:
                removed[start : start + length] = True
        seen.update(windows)
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(data)), removed.tolist().__getitem__
            )
            if is_removed
        ]
        retained_bytes = np.frombuffer(data, np.uint8)[~removed].tobytes()
        expected.append(
            (doc_id, len(data), [(run[0], run[-1] + 1) for run in runs], retained_bytes)
        )
    return expected


def collect_removals(df, **options):
    return sorted(map(tuple, remove_repeated_passages(df, **options).collect()))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(STRINGS, min_size=1, max_size=9).map(sorted), min_size=1, max_size=7
    )
)
def test_merge_runs_returns_sort_order_and_common_prefix_lengths(runs):
    encoded_runs = [FrontCodedStrings.of(np.array(run, np.uint8)) for run in runs]
    assert [run.columns(0, 4).tolist() for run in encoded_runs] == runs
    order, prefix_lengths = merge_runs(encoded_runs, 4)
    merged = [sum(runs, [])[index] for index in order]
    assert merged == sorted(sum(runs, [])) and len(set(order)) == len(merged)
    assert prefix_lengths.tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in zip(merged, merged[1:])),
    ]


@pytest.mark.parametrize(
    ("length", "bucket_suffixes"), [(50, 200_000), (50, 40), (9, 300), (3, 3000)]
)
def test_removals_match_brute_force_for_any_bucket_size(spark, length, bucket_suffixes):
    rng = Random(length)
    passages = [random_prose(rng, rng.randint(5, 20)) for _ in range(4)] + [
        "é語" * 15,
        "\0" * 70,
        "ab" * 40,
    ]

    def sample_fragment():
        passage = rng.choice(passages)
        return passage[
            rng.randint(0, 12) : len(passage) - rng.randint(0, 12)
        ] + "".join(rng.choices("ab\0", k=3))

    rows = [
        (doc_id, "".join(sample_fragment() for _ in range(rng.randint(0, 4))))
        for doc_id in rng.sample(range(-99, 99), 40)
    ]
    actual = collect_removals(
        documents(spark, rows), length=length, bucket_suffixes=bucket_suffixes
    )
    assert actual == expected_removals(rows, length)


def test_handles_edge_case_rows(spark):
    long_text = random_prose(Random(3), 40_000)
    passage = "".join(map(chr, range(65, 115)))
    rows = [
        (1, None),
        (2, ""),
        (3, passage * 2),
        (4, passage[:49]),
        (5, f"1{passage}2"),
        (6, passage[:25]),
        (7, passage[25:]),
        (2**40, long_text),
        (2**41, f"{long_text[:70_000]}~{long_text[70_000:]}"),
    ]
    actual = collect_removals(
        documents(
            spark, [*rows, rows[2], (5, "0"), (None, passage)], "kept", "spans", "marks"
        )
    )
    assert actual == expected_removals(rows)
    assert [row[3] for row in actual[2:5]] == [
        passage.encode() * 2,
        passage[:49].encode(),
        b"12",
    ] and actual[-1][3] == b"~"


def test_handles_empty_input(spark):
    assert collect_removals(documents(spark, [])) == []


def test_repeated_passages_query_hashes_retained_bytes(spark, tiny_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_stored_rows(tiny_dir, "documents")
    ]
    assert sorted(queries.repeated_passages(spark, tiny_dir).collect()) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in expected_removals(rows)
    ]
