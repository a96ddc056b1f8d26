"""Test embedding deduplication against a brute-force cosine similarity matrix."""

import math

import numpy as np
import pytest

from clinicmart.llm import queries
from clinicmart.llm.embedding_dedup import find_embedding_duplicates
from clinicmart.llm.statements import NEAR_DUPLICATE_EMBEDDINGS
from clinicmart.runtime.literals import create_literal_table
from tests.llm.support import assert_matches_sql_statement, connected_component_ids


def collect_duplicates(spark, rows, element_type="float", **options):
    schema = f"vec_id bigint, embedding array<{element_type}>, label int, n_links string, vector string"
    df = create_literal_table(spark, [(*row, "x", "y") for row in rows], schema)
    return sorted(map(tuple, find_embedding_duplicates(df, **options).collect()))


@pytest.mark.parametrize("block_vectors", [4096, 40])
def test_matches_brute_force_regardless_of_block_size(
    spark, as_on_a_cluster, block_vectors
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1200, 12)) * 0.8 ** np.arange(12)
    vectors[:400] = vectors[0] + rng.normal(size=(400, 12)) * 0.05
    vectors[400:450] = vectors[450]
    vectors = rng.permutation(vectors).astype(np.float32).astype(float)
    labels = (rng.random(1200) < 0.15).astype(int)

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(1200, dtype=bool)
    )
    component_ids = connected_component_ids(
        range(1200), np.argwhere(adjacency).tolist()
    )
    rows = zip(range(1200), vectors.tolist(), labels.tolist())
    assert collect_duplicates(spark, rows, block_vectors=block_vectors) == [
        (vec_id, adjacency[vec_id].sum(), component_id, vec_id == component_id)
        for vec_id, component_id in component_ids.items()
    ]


def test_handles_invalid_vectors_and_edge_cases(spark):
    def make_unit_vector(cosine):
        return [cosine, math.sqrt(1 - cosine**2)]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    rows += [
        (30, [1.0, 0.0], 1),
        (30, [1.0, 0.0], 1),
        (31, [1e300, -0.0], 1),
        (32, make_unit_vector(0.93 + 1e-12), 1),
    ]
    rows += [
        (23, [1.0, 0.0], 2),
        (24, make_unit_vector(0.93 - 1e-12), 2),
        (40, [0.0, 2.0, 0.0], 1),
        (41, [-0.0, 2.0, 0.0], 1),
    ]
    assert collect_duplicates(spark, rows, "double") == [
        *((vec_id, 0, vec_id, True) for vec_id in (*range(12), 20, 21, 22, 23, 24)),
        (30, 2, 30, True),
        (31, 2, 30, False),
        (32, 2, 30, False),
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_duplicates(spark, []) == []


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql_statement(
        queries.near_duplicate_embeddings(spark, data_dir),
        NEAR_DUPLICATE_EMBEDDINGS,
        data_dir,
    )
