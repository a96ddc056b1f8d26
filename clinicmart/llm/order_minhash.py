"""Near-duplicate document detection using Order MinHash and banded alignment.

Each text is represented as a sequence of word shingles. Similarity is the fraction of matches in the best
alignment of two texts, ``matches / (shingles in A + shingles in B - matches)``. This equals their Jaccard
similarity when shared passages appear in the same order, and is lower otherwise.

The sketch follows Marçais et al., "Locality-sensitive hashing for the edit distance" (2019).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from clinicmart.llm import arrays
from clinicmart.llm.alignment import has_common_subsequence
from clinicmart.llm.tasks import (
    Columns,
    select_documents,
    map_chunks,
    map_groups,
    deduplicate_by_id,
    skewed_join,
    store,
)
from clinicmart.llm.texts import Texts, Words
from clinicmart.operators.components import connected_components, build_edges_by_key
from clinicmart.operators.joins import broadcast_if_small

_OVERLAP_COLUMNS = 4096


@dataclass(frozen=True)
class OrderMinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair at the threshold shares a signature with probability about ``threshold ** picks``, so the defaults
    miss three such pairs in a million. The block sizes limit the work per task and do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    picks: int = 4
    signatures: int = 24
    seed: int = 0
    block_documents: int = 512
    block_shingles: int = 500_000


def cluster_near_duplicates(
    df: DataFrame,
    config: OrderMinHashConfig = OrderMinHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster exact and near duplicates, returning ``doc_id``, ``class_id`` and ``kept``.

    ``class_id`` is the smallest id in the connected component, and ``kept`` marks the document with that id.

    Null text is treated as empty. A text shorter than a shingle counts as one shingle, and texts without words
    match only exact duplicates. Rows with a null id are dropped; rows sharing an id are deduplicated to the one
    with the greatest text. Other columns are ignored, and empty input yields an empty result.
    """
    documents = deduplicate_by_id(
        select_documents(df, id_column, text_column), "doc_id", "text"
    )
    return _with_class_id(
        documents.select("doc_id"), _find_duplicates(documents, config)
    ).withColumn("kept", col("doc_id") == col("class_id"))


def drop_near_duplicates(
    df: DataFrame,
    config: OrderMinHashConfig = OrderMinHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the row that :func:`cluster_near_duplicates` keeps from each cluster, with all its columns."""
    df = deduplicate_by_id(df, id_column, text_column)
    duplicates = _find_duplicates(select_documents(df, id_column, text_column), config)
    return df.join(
        broadcast_if_small(duplicates), df[id_column] == duplicates["node"], "left_anti"
    )


def _find_duplicates(documents: DataFrame, config: OrderMinHashConfig) -> DataFrame:
    """Map each duplicate ``node`` to its ``root``, the smallest id in its cluster. Roots get no row of their own."""
    hashed_documents = documents.withColumn(
        "key", unhex(sha2(coalesce("text", lit("")), 256))
    )
    sketch_schema = "node bigint, key binary, shingles bigint, signatures array<bigint>"
    sketches = store(
        map_chunks(
            hashed_documents, partial(_compute_signatures, config), sketch_schema
        )
    )
    exact_edges = store(build_edges_by_key(sketches.select("node", "key")))
    unique_sketches = sketches.join(
        broadcast_if_small(exact_edges.select("node")), "node", "left_anti"
    )
    members = _bucket_members(unique_sketches, config)

    duplicates = connected_components(
        exact_edges.unionByName(
            _verify_candidates(_assign_blocks(members), documents, config)
        )
    )
    large_bucket_members = members.where(col("blocks") > 1)
    if large_bucket_members.isEmpty():
        return duplicates
    remaining_candidates = _filter_candidates(
        _with_class_id(large_bucket_members, duplicates), documents, config
    )
    cross_block_edges = _verify_candidates(
        _assign_block_pairs(remaining_candidates, config), documents, config
    )
    return connected_components(
        duplicates.withColumnRenamed("root", "neighbour").unionByName(cross_block_edges)
    )


def _with_class_id(df: DataFrame, duplicates: DataFrame) -> DataFrame:
    joined = df.join(
        broadcast_if_small(duplicates), col("doc_id") == col("node"), "left"
    )
    return joined.select(*df.columns, coalesce("root", "doc_id").alias("class_id"))


def _bucket_members(sketches: DataFrame, config: OrderMinHashConfig) -> DataFrame:
    """Return the documents in each shared signature's bucket, deduplicating buckets with identical members."""
    members = sketches.select(
        col("node").alias("doc_id"), "shingles", explode("signatures").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        count("*").alias("size"),
        F.min("doc_id").alias("pivot"),
        bit_xor(xxhash64("doc_id")).alias("roster"),
        _blocks_needed(count("*"), F.sum("shingles"), config).alias("blocks"),
    )
    distinct_buckets = (
        buckets.where("size > 1")
        .groupBy("roster", "pivot", "blocks")
        .agg(F.min("bucket").alias("bucket"))
    )
    return store(
        skewed_join(
            members, store(distinct_buckets.drop("roster")), ["bucket"], ["doc_id"]
        )
    )


def _blocks_needed(
    document_count: Column, shingle_count: Column, config: OrderMinHashConfig
) -> Column:
    return ceil(
        greatest(
            document_count / config.block_documents,
            shingle_count / config.block_shingles,
        )
    ).cast("int")


def _block_id(block_count_column: str) -> Column:
    return pmod(F.hash("bucket", "doc_id"), col(block_count_column))


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Assign one tile per block, replicating the bucket's pivot to every tile to connect large clusters."""
    is_pivot = col("doc_id") == col("pivot")
    tiles = when(is_pivot, sequence(lit(0), col("blocks") - 1)).otherwise(
        array(_block_id("blocks"))
    )
    return members.select(
        "bucket",
        explode(tiles).alias("tile"),
        "doc_id",
        col("doc_id").alias("class_id"),
    )


def _filter_candidates(
    members: DataFrame, documents: DataFrame, config: OrderMinHashConfig
) -> DataFrame:
    """Keep members that share enough shingles with other clusters to reach the threshold. No matches are lost.

    This prunes very large buckets of documents that only share a passage, in time linear in document length.
    """
    clusters = store(members.select("doc_id", "class_id").distinct())
    texts = documents.join(broadcast_if_small(clusters), "doc_id")
    schema = "doc_id bigint, class_id bigint, shingles array<bigint>"
    shingle_lists = store(map_chunks(texts, partial(_list_shingles, config), schema))
    shingles = shingle_lists.select(
        "doc_id", "class_id", explode("shingles").alias("shingle")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("class_id") < F.max("class_id")).alias("crosses")
    )
    cross_cluster_shingles = store(shingle_flags.where("crosses").select("shingle"))
    shared_occurrences = skewed_join(
        shingles, cross_cluster_shingles, ["shingle"], ["doc_id"]
    )
    members_with_counts = members.join(
        store(shared_occurrences.groupBy("doc_id").count()), "doc_id"
    )
    return store(
        members_with_counts.where(
            col("count") + 1e-9 >= config.threshold * col("shingles")
        ).drop("count", "blocks")
    )


def _assign_block_pairs(members: DataFrame, config: OrderMinHashConfig) -> DataFrame:
    """Assign one tile per pair of blocks, skipping pairs that contain only the bucket's largest cluster."""
    cluster_sizes = members.groupBy("bucket", "class_id").agg(
        count("*").alias("size"), F.sum("shingles").alias("shingles")
    )
    largest = F.max(struct("size", "shingles", "class_id"))
    other_totals = (
        F.sum("size") - largest["size"],
        F.sum("shingles") - largest["shingles"],
    )
    layouts = cluster_sizes.groupBy("bucket").agg(
        largest["class_id"].alias("main_class"),
        _blocks_needed(largest["size"], largest["shingles"], config).alias(
            "main_blocks"
        ),
        _blocks_needed(*other_totals, config).alias("other_blocks"),
    )
    in_largest = col("class_id") == col("main_class")
    block_id = when(
        in_largest, col("other_blocks") + _block_id("main_blocks")
    ).otherwise(_block_id("other_blocks"))
    paired_block_ids = sequence(
        lit(0),
        col("other_blocks") + when(in_largest, 0).otherwise(col("main_blocks")) - 1,
    )
    tiles = transform(
        paired_block_ids,
        lambda other_id: least(block_id, other_id) * lit(2**32)
        + greatest(block_id, other_id),
    )
    members_with_layout = skewed_join(
        members, store(layouts.where("other_blocks > 0")), ["bucket"], ["doc_id"]
    )
    return members_with_layout.select(
        "bucket", explode(tiles).alias("tile"), "doc_id", "class_id"
    )


def _verify_candidates(
    tile_assignments: DataFrame, documents: DataFrame, config: OrderMinHashConfig
) -> DataFrame:
    tiled_documents = documents.join(
        broadcast_if_small(store(tile_assignments)), "doc_id"
    )
    return map_groups(
        tiled_documents,
        ["bucket", "tile"],
        partial(_link_tile, config),
        "node bigint, neighbour bigint",
    )


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in text order, and each text's offset into them."""
    words = Words.of(Texts.of(texts))
    padded_offsets = arrays.lengths_to_offsets(np.maximum(words.counts, shingle_size))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[arrays.ranges(padded_offsets[:-1], words.counts)] = words.hashes
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    return arrays.ngram_hashes(padded, shingle_size)[
        arrays.ranges(padded_offsets[:-1], counts)
    ], arrays.lengths_to_offsets(counts)


def _label_occurrences(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Make repeated shingles within a text distinct by mixing the occurrence index into each hash."""
    keys = (
        shingles
        + arrays.lengths_to_segment_ids(np.diff(offsets)).view(np.uint64)
        * arrays.HASH_MULTIPLIER
    )
    order = np.argsort(keys, kind="stable")
    labelled = shingles.copy()
    labelled[order] += arrays.mix64(
        arrays.ranges(0, np.diff(arrays.run_offsets(keys[order])))
    )
    return labelled


def _compute_signatures(config: OrderMinHashConfig, chunk: pa.RecordBatch) -> Columns:
    """Compute one signature per permutation by hashing its ``picks`` lowest-ranked shingles in text order."""
    shingles, offsets = _hash_shingles(chunk["text"], config.shingle_words)
    labelled = _label_occurrences(shingles, offsets)
    counts = np.diff(offsets)
    positions = np.arange(len(shingles), dtype=np.uint64)
    starts = offsets[:-1][counts > 0]
    multipliers = arrays.mix64(
        np.arange(1, config.signatures + 1) + (config.seed << 32)
    ) | np.uint64(1)

    selected_positions = np.empty(
        (len(starts), config.signatures, config.picks), np.int64
    )
    for index, multiplier in enumerate(multipliers):
        ranks = labelled * multiplier
        ranks &= arrays.HIGH_32_MASK
        ranks |= positions
        for pick in range(config.picks):
            selected_positions[:, index, pick] = min_positions = (
                np.minimum.reduceat(ranks, starts) & arrays.LOW_32_MASK
            )
            ranks[min_positions] |= arrays.HIGH_32_MASK
    selected_positions.sort()
    signatures = multipliers
    for pick in range(config.picks):
        signatures = arrays.mix64(signatures + shingles[selected_positions[:, :, pick]])
    signature_lists = arrays.to_list_array(
        signatures.ravel().view(np.int64),
        arrays.lengths_to_offsets((counts > 0) * config.signatures),
    )
    return [chunk["doc_id"], chunk["key"], counts, signature_lists]


def _list_shingles(config: OrderMinHashConfig, chunk: pa.RecordBatch) -> Columns:
    shingles, offsets = _hash_shingles(chunk["text"], config.shingle_words)
    labelled = _label_occurrences(shingles, offsets).view(np.int64)
    return [chunk["doc_id"], chunk["class_id"], arrays.to_list_array(labelled, offsets)]


def _link_tile(config: OrderMinHashConfig, tile: pa.Table) -> Columns:
    """Return a minimal set of edges connecting the tile's near duplicates, aligning only unconnected pairs."""
    doc_ids = tile["doc_id"].to_numpy()
    cluster_ids = tile["class_id"].to_numpy().copy()
    shingles, offsets = _hash_shingles(tile["text"], config.shingle_words)
    counts = np.diff(offsets)
    sequences = np.split(shingles, offsets[1:-1])
    min_matches = np.ceil(
        np.add.outer(counts, counts) * (config.threshold / (1 + config.threshold))
        - 1e-9
    )
    is_candidate = np.tril(_count_shared_shingles(shingles, offsets) >= min_matches, -1)

    nodes, neighbours = [], []
    for i in np.flatnonzero(is_candidate.any(axis=1)):
        for j in np.flatnonzero(is_candidate[i] & (cluster_ids != cluster_ids[i])):
            if cluster_ids[i] == cluster_ids[j]:
                continue
            if has_common_subsequence(
                sequences[i].tolist(), sequences[j].tolist(), int(min_matches[i, j])
            ):
                cluster_ids[cluster_ids == cluster_ids[i]] = cluster_ids[j]
                nodes.append(i)
                neighbours.append(j)
    return [doc_ids[nodes], doc_ids[neighbours]]


def _count_shared_shingles(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count shingles shared by each pair of distinct texts in any order, an upper bound on alignment matches."""
    labelled = _label_occurrences(shingles, offsets)
    num_texts = len(offsets) - 1
    order = np.argsort(labelled)
    doc_freqs = np.diff(arrays.run_offsets(labelled[order]))
    text_indices = arrays.lengths_to_segment_ids(np.diff(offsets))[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    column_indices = arrays.lengths_to_segment_ids(doc_freqs[doc_freqs > 1])

    overlaps = np.zeros((num_texts, num_texts))
    batch_offsets = arrays.run_offsets(column_indices // _OVERLAP_COLUMNS)
    for batch in map(slice, batch_offsets[:-1], batch_offsets[1:]):
        batch_columns = column_indices[batch] % _OVERLAP_COLUMNS
        incidence_matrix = np.zeros((num_texts, batch_columns[-1] + 1), np.float32)
        incidence_matrix[text_indices[batch], batch_columns] = 1
        overlaps += incidence_matrix @ incidence_matrix.T
    return overlaps
