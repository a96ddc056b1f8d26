"""Tests for benchmark contamination detection against a brute-force sliding-window search."""

import re
from random import Random

import pytest

from clinicmart.llm import queries
from clinicmart.llm.statements import BENCHMARK_CONTAMINATION
from clinicmart.llm.winnowing import drop_contaminated, find_contamination
from clinicmart.runtime.literals import create_literal_table
from tests.llm.support import assert_matches_sql_statement, documents, random_words


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def expected_hits(text, items):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        size = min(len(item), 10)
        windows = {
            tuple(item[start : start + size])
            for start in range(len(item) - size + 1)
            if size
        }
        for start in range(len(words)):
            if tuple(words[start : start + size]) in windows:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_ids - {None})


def benchmark(spark, items):
    return create_literal_table(
        spark,
        [(*item, "x") for item in items],
        "item_id bigint, text string, doc_id string",
    )


def collect_hits(spark, rows, items, **options):
    hits_df = find_contamination(
        documents(spark, rows, "n_words", "item_id"), benchmark(spark, items), **options
    )
    return sorted(map(tuple, hits_df.collect()))


@pytest.mark.parametrize("gram", [1, 4, 7, 10])
def test_finds_all_shared_windows_in_repetitive_texts(spark, gram):
    rng = Random(gram)
    items = [
        (size, " ".join(rng.choices("ab", k=size))) for size in (7, 9, 10, 11, 25, 40)
    ]
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 150))) for _ in range(60)]
    expected = [
        (doc_id, *expected_hits(text, items)) for doc_id, text in enumerate(texts)
    ]
    assert collect_hits(spark, texts, items, gram=gram) == expected


def test_edge_case_rows(spark):
    passage = [f"p{n}" for n in range(14)]
    filler = " ".join(random_words(Random(0), 100_000))
    items = [
        (1, " ".join(passage)),
        (1, " ".join(passage)),
        (2, "Émile"),
        (3, None),
        (4, "--"),
        (None, "no id"),
    ]
    texts = [
        None,
        "",
        " ".join(passage[:9]),
        ", ".join(passage[2:12]).upper(),
        "émile",
        "ÉMILE!",
        "has no id",
        f"{filler} {' '.join(passage)}",
        " ".join(passage[:5]),
        " ".join(passage[5:]),
    ]
    expected = [
        (doc_id, *expected_hits(text, items)) for doc_id, text in enumerate(texts)
    ]
    assert [bool(hit_positions) for _, _, hit_positions, _ in expected] == [
        False,
        False,
        False,
        True,
        False,
        True,
        True,
        True,
        False,
        False,
    ]
    assert (
        collect_hits(spark, [*enumerate(texts), (3, texts[3]), (None, "Émile")], items)
        == expected
    )


def test_empty_tables(spark):
    assert collect_hits(spark, ["some words"], []) == [(0, 2, [], [])]
    assert collect_hits(spark, [], [(1, "some words")]) == []


def test_drop_contaminated_preserves_clean_rows(spark):
    docs_df = documents(spark, ["a leaked answer", "clean", None], "span")
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(1, "Leaked answer")]))
    assert sorted(clean_df.collect()) == [(1, "clean", "span"), (2, None, "span")]


def test_contamination_query_matches_sql(spark, without_broadcasts, data_dir):
    assert_matches_sql_statement(
        queries.benchmark_contamination(spark, data_dir),
        BENCHMARK_CONTAMINATION,
        data_dir,
    )
