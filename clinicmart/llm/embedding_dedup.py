"""Find near-duplicate embeddings with an exact, tiled comparison along their principal axes.

Rotating onto the principal axes preserves cosine similarity and concentrates each vector in its leading
dimensions. The remaining dimensions add at most the product of their norms to a dot product, so most
pairs are pruned after a few dimensions. Vectors far apart on the first axis are never compared.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from clinicmart.llm.tasks import (
    Batches,
    Columns,
    map_groups,
    deduplicate_by_id,
    store,
    sum_arrays,
)
from clinicmart.operators.components import connected_components
from clinicmart.operators.joins import join_lookup

_GROUP_KEYS = ["label", "dimensions"]
_TILE_SIZE = 256
_TOLERANCE = 1e-9


def find_embedding_duplicates(
    df: DataFrame,
    threshold: float = 0.93,
    block_vectors: int = 4096,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Link vectors with the same label whose double-precision cosine similarity is at least ``threshold``.

    Returns each ``vec_id`` with its number of direct links (``n_links``), the smallest id in its connected
    component (``component_id``), and whether it has that id (``kept``). ``block_vectors`` limits the task
    size and does not affect the result.

    A vector has no links if its label is null, or if it is null, zero or has a null or non-finite
    element. Vectors of different lengths are never linked. Rows with a null id are dropped, and repeated ids
    are deduplicated by keeping the greatest row. Other columns are ignored, and empty input gives an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    columns = df[id_column].cast("bigint"), df[label_column], df[vector_column]
    vectors = deduplicate_by_id(
        df.select(*columns).toDF("vec_id", "label", "vector"),
        "vec_id",
        "label",
        "vector",
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    valid = vectors.where(
        col("label").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )
    distinct = valid.groupBy("label", "vector").agg(
        F.min("vec_id").alias("node"), count("*").alias("copies")
    )
    distinct = store(distinct.withColumn("dimensions", size("vector")))

    axes = compute_principal_axes(distinct)
    assignments = _assign_block_pairs(distinct, axes, threshold, block_vectors)
    compare = partial(_compare_blocks, axes, threshold)
    edges = store(
        map_groups(
            assignments,
            [*_GROUP_KEYS, "low", "high"],
            compare,
            "node bigint, neighbour bigint, links bigint",
        )
    )

    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    linked = distinct.join(link_counts, "node", "left").join(
        connected_components(edges), "node", "left"
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    linked = linked.select(
        "label",
        "vector",
        n_links.alias("n_links"),
        coalesce("root", "node").alias("root"),
    )
    result = join_lookup(
        vectors, store(linked.where("n_links > 0")), ["label", "vector"], ["vec_id"]
    )
    component = coalesce("root", "vec_id")
    return result.select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        (col("vec_id") == component).alias("kept"),
    )


def compute_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Compute the principal axes of the normalized vectors with the most common dimensionality.

    The axes are returned as columns in descending eigenvalue order.
    """
    most_common = (
        vectors.groupBy("dimensions")
        .count()
        .orderBy(desc("count"), "dimensions")
        .first()
    )
    n_dims = most_common["dimensions"] if most_common else 1

    def compute_second_moments(batches: Batches) -> Iterator[np.ndarray]:
        for batch in batches:
            unit_vectors = _l2_normalize(_to_scaled_matrix(batch["vector"]))
            yield unit_vectors.T @ unit_vectors

    matching_vectors = vectors.where(col("dimensions") == n_dims).select("vector")
    return (
        np.linalg.eigh(
            sum_arrays(matching_vectors, compute_second_moments, (n_dims, n_dims))
        )
        .eigenvectors[:, ::-1]
        .copy()
    )


def find_similar_pairs(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, column and cosine of each pair of rotated unit vectors that meets the threshold within tolerance.

    Dot products are accumulated over growing slices of dimensions. After each slice, rows and columns with
    no pair that can still reach the threshold are pruned, and the search stops early if the tile is empty.
    """
    n_dims = left.shape[1]
    rows = np.arange(len(left))
    columns = np.arange(len(right))
    start = 0
    products = np.zeros((len(left), len(right)))
    while start < n_dims and len(rows):
        stop = min(max(2 * start, n_dims // 4, 1), n_dims)
        products += left[rows, start:stop] @ right[columns, start:stop].T
        residual = np.outer(
            np.linalg.norm(left[rows, stop:], axis=1),
            np.linalg.norm(right[columns, stop:], axis=1),
        )
        is_candidate = products + residual >= threshold - _TOLERANCE
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        products = products[row_mask][:, column_mask]
        start = stop
    row, column = np.nonzero(products >= threshold - _TOLERANCE)
    return rows[row], columns[column], products[row, column]


def _assign_block_pairs(
    vectors: DataFrame, axes: np.ndarray, threshold: float, block_vectors: int
) -> DataFrame:
    """Replicate each vector for every block it must be compared with; ``low`` and ``high`` identify the block pair.

    The first axis is split into bands as wide as the maximum distance between linked vectors, and each band
    is hash-partitioned into blocks.
    """
    band_width = math.sqrt(2 - 2 * threshold) + 1e-3
    banded = store(
        vectors.withColumn("band", floor(_project_on_first_axis(axes) / band_width))
    )
    bands = banded.groupBy(*_GROUP_KEYS, "band").agg(
        ceil(count("*") / block_vectors).alias("blocks")
    )

    def count_blocks_through(band_offset: int) -> Column:
        window = (
            Window.partitionBy(*_GROUP_KEYS)
            .orderBy("band")
            .rangeBetween(Window.unboundedPreceding, band_offset)
        )
        return coalesce(F.sum("blocks").over(window), lit(0))

    bands = bands.withColumns(
        {
            "first": count_blocks_through(-1),
            "near": count_blocks_through(-2),
            "far": count_blocks_through(1),
        }
    )
    assignments = join_lookup(
        banded, store(bands), [*_GROUP_KEYS, "band"], ["node"]
    ).select(
        *vectors.columns,
        (col("first") + pmod(xxhash64("node"), col("blocks"))).alias("block"),
        explode(sequence("near", col("far") - 1)).alias("other"),
    )
    return assignments.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    )


def _project_on_first_axis(axes: np.ndarray) -> Column:
    """Project each normalized vector onto the first axis. Vectors with a different dimensionality get 0."""

    def project(vectors: pa.Array) -> pa.Array:
        matches_dims = vectors.value_lengths().to_numpy() == len(axes)
        projections = np.zeros(len(vectors))
        if matches_dims.any():
            projections[matches_dims] = (
                _l2_normalize(_to_scaled_matrix(vectors.filter(matches_dims)))
                @ axes[:, 0]
            )
        return pa.array(projections)

    return arrow_udf(project, "double")("vector")


def _compare_blocks(
    axes: np.ndarray, threshold: float, block_pair: pa.Table
) -> Columns:
    """Compare two blocks and return each linked vector's id, local component root and link count."""
    ids, copies, blocks = (
        block_pair[name].to_numpy() for name in ("node", "copies", "block")
    )
    vectors = _to_scaled_matrix(block_pair["vector"])
    rotated = (
        _l2_normalize(vectors) @ axes
        if vectors.shape[1] == len(axes)
        else _l2_normalize(vectors)
    )
    order = np.argsort(rotated[:, 0])
    low = block_pair["low"][0].as_py()
    high = block_pair["high"][0].as_py()
    left = order[blocks[order] == low]
    right = order[blocks[order] == high]

    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for row_start in range(0, len(left), _TILE_SIZE):
        for column_start in range(
            row_start if low == high else 0, len(right), _TILE_SIZE
        ):
            rows = left[row_start : row_start + _TILE_SIZE]
            columns = right[column_start : column_start + _TILE_SIZE]
            row, column, cosines = find_similar_pairs(
                rotated[rows], rotated[columns], threshold
            )
            src, dst = rows[row], columns[column]
            borderline = np.flatnonzero(cosines < threshold + _TOLERANCE)
            cosines[borderline] = _cosine_similarities(
                vectors[src[borderline]], vectors[dst[borderline]]
            )
            is_linked = (cosines >= threshold) & (
                (low != high) | (row_start + row < column_start + column)
            )
            src, dst = src[is_linked], dst[is_linked]
            np.add.at(link_counts, src, copies[dst])
            np.add.at(link_counts, dst, copies[src])
            roots = _union_components(roots, src, dst)
    return [
        ids[link_counts > 0],
        ids[roots[link_counts > 0]],
        link_counts[link_counts > 0],
    ]


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge the components connected by the given edges (union-find) and return each element's root."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a float64 matrix, scaling each by a power of two so that its squares stay in range."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=1) / (
        np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    )
