"""Helpers for testing with small corpora of synthetic words."""

from random import Random

import duckdb

from clinicmart.runtime.literals import create_literal_table
from tests.support import DUCKDB_TYPES, assert_same_rows

SYLLABLES = "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo na ne ni no ra re ri ro ta te ti to".split()


def random_words(rng: Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_prose(rng: Random, num_words: int) -> str:
    words = random_words(rng, num_words)
    sentences = (
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def documents(spark, texts, *extra_columns):
    """Build a documents DataFrame from texts or ``(doc_id, text)`` pairs, with extra columns to test name collisions."""
    rows = [
        entry if isinstance(entry, tuple) else (doc_id, entry)
        for doc_id, entry in enumerate(texts)
    ]
    schema = ", ".join(
        ["doc_id bigint, text string", *(f"`{name}` string" for name in extra_columns)]
    )
    return create_literal_table(spark, [(*row, *extra_columns) for row in rows], schema)


def connected_component_ids(ids, edges):
    """Map each id to the smallest id in its connected component, using union-find."""
    parents = {node: node for node in ids}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parents[max_root] = min_root
    return {node: find_root(node) for node in ids}


def assert_matches_sql_statement(df, sql, data_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "embeddings"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    expected = connection.sql(sql)
    assert df.dtypes == [
        (name, DUCKDB_TYPES[str(dtype)])
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert_same_rows(df.collect(), expected.fetchall())
