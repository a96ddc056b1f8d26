"""Tests for near-duplicate clustering, checked against a brute-force pairwise comparison."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest

from clinicmart.llm.alignment import has_common_subsequence
from clinicmart.llm.order_minhash import (
    OrderMinHashConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import documents, random_words, connected_component_ids


def longest_common_subsequence(left, right):
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row, row = row, [0]
        for j, right_item in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_item == right_item
                else max(row[-1], prev_row[j + 1])
            )
    return row[-1]


def shingles(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
    return [
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    ]


def are_near_duplicates(left, right):
    threshold = 4 * (len(left) + len(right))
    return (
        9 * (Counter(left) & Counter(right)).total() >= threshold
        and 9 * longest_common_subsequence(left, right) >= threshold
    )


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return words


def collect_class_ids(df, config=OrderMinHashConfig()):
    rows = cluster_near_duplicates(df, config).collect()
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row.class_id for row in rows}


@pytest.mark.parametrize("alphabet", [2, 5, 1000])
def test_banded_alignment_matches_exact_lcs_length(alphabet, monkeypatch):
    monkeypatch.setattr("clinicmart.llm.alignment._STRIPE_ROWS", 16)
    monkeypatch.setattr("clinicmart.llm.alignment._NARROW_DRIFT", 3)
    rng = Random(alphabet)
    for _ in range(40):
        left = rng.choices(range(alphabet), k=rng.randint(0, 260))
        right = list(left)
        for _ in range(rng.choice([0, 2, 10, 60])):
            pos = rng.randint(0, len(right))
            right[pos : pos + rng.randint(0, 9)] = rng.choices(
                range(alphabet), k=rng.randint(0, 9)
            )
        lcs_length = longest_common_subsequence(left, right)
        assert has_common_subsequence(
            left, right, lcs_length
        ) and has_common_subsequence(right, left, lcs_length // 2)
        assert not has_common_subsequence(left, right, lcs_length + 1)


def test_alignment_scales_to_one_million_elements():
    sequence = list(range(1_000_000))
    assert has_common_subsequence(
        sequence, [element for element in sequence if element % 1000], 900_000
    )


@pytest.mark.parametrize("block_documents", [512, 4])
def test_clusters_match_brute_force_for_any_block_size(
    spark, without_broadcasts, block_documents
):
    rng = Random(1)
    base_words, shared_prefix, revision = (
        random_words(rng, count) for count in (90, 70, 80)
    )
    texts = [apply_random_edits(rng, base_words, rng.randint(0, 5)) for _ in range(50)]
    texts += [shared_prefix + random_words(rng, rng.randint(3, 30)) for _ in range(30)]
    texts += [revision := apply_random_edits(rng, revision, 1) for _ in range(15)]
    texts += [random_words(rng, rng.randint(1, 60)) for _ in range(20)]
    rng.shuffle(texts)
    texts = [" ".join(words) for words in texts]

    doc_shingles = [shingles(text) for text in texts]
    edges = [
        pair
        for pair in combinations(range(len(texts)), 2)
        if are_near_duplicates(doc_shingles[pair[0]], doc_shingles[pair[1]])
    ]
    config = OrderMinHashConfig(block_documents=block_documents)
    assert collect_class_ids(
        documents(spark, texts), config
    ) == connected_component_ids(range(len(texts)), edges)


def test_handles_edge_case_rows_and_similarity_boundaries(spark):
    rng = Random(2)
    long_words = random_words(rng, 30_000)
    words_to_swap = random_words(rng, 200)
    short_words = [f"w{n}" for n in range(9)]
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "?!"),
        (5, "..."),
        (6, "Two words"),
        (7, "two, WORDS!"),
        (None, "Two words"),
        (8, " ".join(long_words)),
        (9, " ".join(apply_random_edits(rng, long_words, 300))),
        (10, " ".join(words_to_swap)),
        (11, " ".join(words_to_swap[100:] + words_to_swap[:100])),
        (12, " ".join(short_words)),
        (13, " ".join(short_words[:8])),
        (14, " ".join(short_words[2:])),
        (15, "la " * 100),
        (16, "la " * 90),
        (17, "la " * 30),
        (17, "la " * 30),
        (-3, "?!"),
    ]
    assert collect_class_ids(documents(spark, rows, "class_id", "node", "key")) == {
        1: 1,
        2: 1,
        -3: -3,
        3: -3,
        4: -3,
        5: 5,
        6: 6,
        7: 6,
        8: 8,
        9: 8,
        10: 10,
        11: 11,
        12: 12,
        13: 12,
        14: 14,
        15: 15,
        16: 15,
        17: 17,
    }


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    df = documents(
        spark,
        [(5, "same text"), (3, "Same text."), (3, "Same text."), (4, None)],
        "node",
        "root",
    )
    assert sorted(drop_near_duplicates(df).collect()) == [
        (3, "Same text.", "node", "root"),
        (4, None, "node", "root"),
    ]


def test_handles_empty_input(spark):
    assert collect_class_ids(documents(spark, [])) == {}
