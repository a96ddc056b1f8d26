"""Exact substring deduplication across documents, using a distributed merge sort of suffixes.

Sorting every suffix would shuffle about 40 times the corpus size. Instead, each window is represented by
the suffix at its *anchor*, the position of its minimizer (the k-gram with the smallest hash). Identical
windows have the same anchor offset, and adjacent windows usually share an anchor. There are three stages:

1. Count the anchor hashes and drop those that occur once, since their windows are unique.
2. Sort the remaining suffixes within each task and shuffle them as front-coded runs, one per bucket.
3. Merge each bucket's runs with a loser tree. The resulting longest common prefix (LCP) lengths, together
   with the bytes preceding each anchor, identify exactly which windows are equal.

Hashes are only used to select and partition suffixes. Every removal is based on an exact byte comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, octet_length

from clinicmart.llm import arrays
from clinicmart.llm.exchange import (
    REPLY_SCHEMA,
    partition_by_bucket,
    gather_replies,
    batch_records,
    pack,
    pack_replies,
    unpack,
)
from clinicmart.llm.string_merge import (
    FrontCodedStrings,
    common_prefix_lengths,
    merge_runs,
    argsort_strings,
)
from clinicmart.llm.tasks import (
    Batches,
    Columns,
    select_documents,
    map_chunks,
    map_groups,
    map_partitions,
    deduplicate_by_id,
    store,
    iter_text_chunks,
)
from clinicmart.llm.texts import Texts, mask_to_prefix, to_limbs

MAX_HOT_ANCHORS = 1_000_000

_SCAN_BYTES = 2**16
_ANCHOR_BATCH_SIZE = 2**13
_ANCHORS_PER_SUFFIX = 4
# A mark packs an anchor's position, then the distances back to its last and first window starts (one byte each).
_ANCHOR_DTYPE = np.dtype(
    [("hash", "<u8"), ("weight", "<u4"), ("doc", "<i8"), ("mark", "<i8")]
)
_LOCATION_DTYPE = np.dtype([("doc", "<i8"), ("position", "<i4")])
_SPAN_DTYPE = np.dtype([("doc", "<i8"), ("start", "<i4"), ("end", "<i4")])


@dataclass(frozen=True)
class _WindowLayout:
    """Anchoring parameters and suffix sort key layout for windows of ``length`` bytes.

    A key consists of the suffix's first ``length`` bytes, the preceding ``slack`` bytes in reverse order,
    and the two distance bytes of its mark. Bytes outside all of the anchor's windows are zeroed.
    """

    length: int

    @property
    def gram(self) -> int:
        return self.length // 16 * 8 or self.length // 2

    @property
    def slack(self) -> int:
        return self.length - self.gram

    @property
    def key_width(self) -> int:
        return self.length + self.slack + 2

    def hash_grams(self, limbs: np.ndarray, starts: np.ndarray | slice) -> np.ndarray:
        hashes = np.uint64(0)
        for offset in range(0, self.gram, 8):
            limb = limbs[offset:][starts]
            hashes = hashes + (
                limb
                if offset + 8 <= self.gram
                else mask_to_prefix(limb, self.gram - offset)
            )
            hashes *= arrays.HASH_MULTIPLIER
        return hashes


def remove_repeated_passages(
    df: DataFrame,
    length: int = 50,
    bucket_suffixes: int = 200_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every window of ``length`` UTF-8 bytes that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, the sorted ``removed`` byte spans and the ``kept`` bytes. ``kept`` is
    binary because a span may end inside a multi-byte character. ``bucket_suffixes`` bounds per-task memory
    and does not affect the result.

    Null text is treated as empty, and duplicates within a single document are kept. Rows with a null id are
    dropped; for duplicate ids, the lexicographically greatest text is used. Other columns are ignored, and
    empty input produces an empty result.
    """
    if not 2 <= length <= 256:
        raise ValueError("length must be from 2 to 256 bytes")
    layout = _WindowLayout(length)
    sc = df.sparkSession.sparkContext
    documents = deduplicate_by_id(
        select_documents(df, id_column, text_column), "doc_id", "text"
    )

    repeated_anchors = _find_repeated_anchors(documents, layout, bucket_suffixes)
    marks = repeated_anchors.where("hash IS NULL")
    hot_anchors = repeated_anchors.where("hash IS NOT NULL").select("hash", "size")
    hot_anchors = (
        hot_anchors.orderBy(desc("size"), "hash").limit(MAX_HOT_ANCHORS).toArrow()
    )
    num_anchors = marks.agg(F.sum("size")).first()[0] or 0
    estimated_suffixes = (
        num_anchors + int(hot_anchors["size"].to_numpy().sum()) * layout.slack // 2
    )
    num_buckets = max(estimated_suffixes // bucket_suffixes + 1, sc.defaultParallelism)

    hot_hashes = sc.broadcast(np.unique(hot_anchors["hash"].to_numpy()).view(np.uint64))
    partition_runs = partial(
        _partition_sorted_runs, layout, hot_hashes, num_buckets, 2 * bucket_suffixes
    )
    marked_documents = documents.join(gather_replies(marks, "marks"), "doc_id")
    runs = map_partitions(
        marked_documents,
        partition_runs,
        "bucket bigint, shared binary, tails binary, places binary, settled binary",
    )
    merge_bucket = partial(_merge_bucket, layout, num_buckets)
    spans = store(map_groups(runs, ["bucket"], merge_bucket, REPLY_SCHEMA))

    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start bigint, end bigint>>, kept binary"
    return map_chunks(
        documents.join(gather_replies(spans, "spans"), "doc_id", "left"),
        _remove_spans,
        schema,
    )


def _find_repeated_anchors(
    documents: DataFrame, layout: _WindowLayout, bucket_suffixes: int
) -> DataFrame:
    """Return reply rows with the marks of all repeated anchors, plus each hot anchor's ``hash`` and ``size``."""
    bucket_size = _ANCHORS_PER_SUFFIX * bucket_suffixes
    estimated_anchors = (
        2
        * (documents.agg(F.sum(octet_length("text"))).first()[0] or 0)
        // (layout.slack + 2)
    )
    num_buckets = max(
        estimated_anchors // bucket_size + 1,
        documents.sparkSession.sparkContext.defaultParallelism,
    )
    partition_anchors = partial(_partition_anchors, layout, num_buckets, bucket_size)
    bucketed_anchors = map_partitions(
        documents, partition_anchors, "bucket bigint, anchors binary"
    )
    count_anchors = partial(_count_anchors, num_buckets, max(bucket_suffixes // 4, 2))
    return store(
        map_groups(
            bucketed_anchors, ["bucket"], count_anchors, f"{REPLY_SCHEMA}, hash bigint"
        )
    )


def _find_anchors(layout: _WindowLayout, batches: Batches) -> Iterator[np.ndarray]:
    """Yield anchor records, one per run of consecutive windows that share a minimizer within a document."""
    for batch in batches:
        texts = Texts.of(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        doc_bounds = np.sort(
            np.concatenate([texts.offsets, texts.offsets - layout.length + 1])
        )
        for base in range(0, len(texts.data) - layout.length + 1, _SCAN_BYTES):
            data = texts.data[base : base + _SCAN_BYTES + layout.length - 1]
            hashes = layout.hash_grams(
                to_limbs(data).copy(), slice(len(data) - layout.gram + 1)
            )
            minimizers = arrays.sliding_argmin(hashes, layout.slack + 1)

            is_boundary = np.ones(len(minimizers) + 1, bool)
            is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
            is_boundary[
                doc_bounds[
                    slice(*np.searchsorted(doc_bounds, [base, base + len(minimizers)]))
                ]
                - base
            ] = True
            run_bounds = np.flatnonzero(is_boundary)
            doc_indices = arrays.segment_ids_at(texts.offsets, base + run_bounds[:-1])
            within_doc = (
                base + run_bounds[:-1] + layout.length <= texts.offsets[doc_indices + 1]
            )
            first_starts = run_bounds[:-1][within_doc]
            last_starts = run_bounds[1:][within_doc] - 1
            doc_indices = doc_indices[within_doc]

            positions = minimizers[first_starts]
            anchors = np.zeros(len(positions), _ANCHOR_DTYPE)
            anchors["hash"], anchors["doc"] = (
                arrays.mix64(hashes[positions]),
                doc_ids[doc_indices],
            )
            anchors["mark"] = (
                (base + positions - texts.offsets[doc_indices]) << 16
                | (positions - last_starts) << 8
                | (positions - first_starts)
            )
            yield anchors


def _partition_anchors(
    layout: _WindowLayout, num_buckets: int, batch_size: int, batches: Batches
) -> Iterator[Columns]:
    """Partition anchors into buckets, pre-aggregating the counts within each batch.

    One anchor per hash holds the count and is partitioned by hash. The rest are known duplicates that
    can go to any bucket, so they are partitioned by document.
    """
    for anchors in batch_records(_find_anchors(layout, batches), batch_size):
        order = np.argsort(anchors["hash"])
        run_bounds = arrays.run_offsets(anchors["hash"][order])
        anchors["weight"][order[run_bounds[:-1]]] = np.diff(run_bounds)
        partition_keys = np.where(
            anchors["weight"] > 0, anchors["hash"], arrays.mix64(anchors["doc"])
        )
        anchors["hash"] &= arrays.LOW_32_MASK
        partitions = partition_by_bucket(partition_keys, num_buckets)
        yield [
            list(partitions),
            [pack(anchors.take(indices)) for indices in partitions.values()],
        ]


def _count_anchors(shards: int, hot_threshold: int, bucket: pa.Table) -> Columns:
    """Return reply rows for the bucket's repeated anchors, then a row per hash whose count reaches ``hot_threshold``."""
    anchors = unpack(bucket["anchors"], _ANCHOR_DTYPE)
    hashes, hash_indices = np.unique(anchors["hash"], return_inverse=True)
    counts = np.bincount(hash_indices, anchors["weight"]).astype(np.int64)
    is_repeated = (anchors["weight"] == 0) | (counts[hash_indices] > 1)
    targets, replies, sizes = pack_replies(
        shards, anchors["doc"][is_repeated], anchors["mark"][is_repeated]
    )
    hot_hashes = hashes[counts >= hot_threshold].tolist()
    hot_counts = counts[counts >= hot_threshold].tolist()
    nulls = [None] * len(hot_hashes)
    return [
        targets + nulls,
        replies + nulls,
        sizes + hot_counts,
        [None] * len(sizes) + hot_hashes,
    ]


def _extract_suffixes(
    layout: _WindowLayout, hot_hashes: np.ndarray, batches: Batches
) -> Iterator[np.ndarray]:
    """Yield suffix records for the marked anchors, splitting hot anchors into one per window to avoid bucket skew."""
    suffix_dtype = np.dtype(
        [
            ("key", np.uint8, layout.key_width),
            ("place", _LOCATION_DTYPE),
            ("route", "<u8"),
        ]
    )
    masks = np.tri(layout.length + 1, layout.length, -1, np.uint8)
    for chunk in iter_text_chunks(batches):
        texts = Texts.of(chunk["text"])
        all_marks = chunk["marks"].flatten().to_numpy()
        doc_ids = chunk["doc_id"].to_numpy()
        all_doc_indices = arrays.lengths_to_segment_ids(
            chunk["marks"].value_lengths().to_numpy()
        )
        limbs = to_limbs(texts.data)
        context_view = sliding_window_view(
            np.pad(texts.data, layout.slack), layout.slack + layout.length
        )
        for base in range(0, len(all_marks), _ANCHOR_BATCH_SIZE):
            marks, doc_indices = (
                all_marks[base : base + _ANCHOR_BATCH_SIZE],
                all_doc_indices[base : base + _ANCHOR_BATCH_SIZE],
            )
            partition_keys = arrays.mix64(
                layout.hash_grams(limbs, texts.offsets[doc_indices] + (marks >> 16))
            )
            short_hashes = partition_keys & arrays.LOW_32_MASK
            is_hot = np.searchsorted(
                hot_hashes, short_hashes, "left"
            ) < np.searchsorted(hot_hashes, short_hashes, "right")
            copies = np.where(is_hot, (marks & 255) - (marks >> 8 & 255) + 1, 1)
            marks, doc_indices, partition_keys, is_hot = (
                np.repeat(column, copies)
                for column in (marks, doc_indices, partition_keys, is_hot)
            )
            marks = np.where(
                is_hot,
                ((marks >> 16) - (marks & 255) + arrays.ranges(0, copies)) << 16,
                marks,
            )

            min_lookback = marks >> 8 & 255
            max_lookback = marks & 255
            contexts = context_view[texts.offsets[doc_indices] + (marks >> 16)]
            suffixes = np.empty(len(marks), suffix_dtype)
            keys = suffixes["key"]
            keys[:, : layout.length] = (
                contexts[:, layout.slack :] * masks[layout.length - min_lookback]
            )
            keys[:, layout.length : -2] = (
                contexts[:, layout.slack - 1 :: -1]
                * masks[max_lookback, : layout.slack]
            )
            keys[:, -2], keys[:, -1] = min_lookback, max_lookback
            partition_keys[is_hot] = arrays.mix64(
                keys[is_hot] @ arrays.mix64(np.arange(1, layout.key_width + 1))
            )
            (
                suffixes["place"]["doc"],
                suffixes["place"]["position"],
                suffixes["route"],
            ) = (doc_ids[doc_indices], marks >> 16, partition_keys)
            yield suffixes


def _partition_sorted_runs(
    layout: _WindowLayout,
    hot_hashes: Broadcast,
    num_buckets: int,
    batch_size: int,
    batches: Batches,
) -> Iterator[Columns]:
    """Sort each batch of suffixes and partition it into front-coded runs.

    For equal keys, only the suffixes with the smallest document id are shuffled. The rest are resolved
    locally as duplicate spans.
    """
    for suffixes in batch_records(
        _extract_suffixes(layout, hot_hashes.value, batches), batch_size
    ):
        suffixes = suffixes.take(argsort_strings(suffixes["key"]))
        keys, locations = suffixes["key"], suffixes["place"]
        is_new_key = common_prefix_lengths(keys) < layout.key_width
        is_duplicate = (
            locations["doc"]
            > np.minimum.reduceat(locations["doc"], np.flatnonzero(is_new_key))[
                np.cumsum(is_new_key) - 1
            ]
        )
        duplicate_spans = _spans_around(
            layout,
            locations[is_duplicate],
            keys[is_duplicate, -2],
            keys[is_duplicate, -1],
        )

        shuffle_indices = np.flatnonzero(~is_duplicate)
        relative_partitions = partition_by_bucket(
            suffixes["route"][shuffle_indices], num_buckets
        )
        partitions = {
            bucket: shuffle_indices[indices]
            for bucket, indices in relative_partitions.items()
        }
        runs = [FrontCodedStrings.of(keys[indices]) for indices in partitions.values()]
        yield [
            list(partitions),
            [pack(run.shared) for run in runs],
            [zstandard.compress(run.tails, 1) for run in runs],
            [pack(locations[indices]) for indices in partitions.values()],
            [
                pack(spans)
                for spans in np.array_split(
                    _merge_spans(duplicate_spans), len(partitions)
                )
            ],
        ]


def _merge_bucket(layout: _WindowLayout, shards: int, bucket: pa.Table) -> Columns:
    """Merge a bucket's runs and return reply rows with the spans to remove, packed as ``start << 32 | end``."""
    runs = [
        FrontCodedStrings(
            unpack([packed_lcp], np.int16), zstandard.decompress(tails.as_py())
        )
        for packed_lcp, tails in zip(bucket["shared"], bucket["tails"], strict=True)
    ]
    order, lcp = merge_runs(runs, layout.key_width)
    concatenated = FrontCodedStrings(
        np.concatenate([run.shared for run in runs]),
        b"".join(run.tails for run in runs),
    )
    contexts = concatenated.columns(layout.length, layout.key_width)[
        order[lcp < layout.key_width]
    ]
    duplicate_spans = _repeated_spans(
        layout, lcp, contexts, unpack(bucket["places"], _LOCATION_DTYPE).take(order)
    )
    spans = np.concatenate([duplicate_spans, unpack(bucket["settled"], _SPAN_DTYPE)])
    return pack_replies(
        shards, spans["doc"], spans["start"].astype(np.int64) << 32 | spans["end"]
    )


def _repeated_spans(
    layout: _WindowLayout, lcp: np.ndarray, contexts: np.ndarray, locations: np.ndarray
) -> np.ndarray:
    """Return the spans to remove around the sorted suffixes.

    ``contexts`` holds the part of each distinct key after the suffix bytes. Two windows that start
    ``lookback`` bytes before their anchors are equal if their suffixes match on the first
    ``length - lookback`` bytes and the ``lookback`` bytes before the anchors also match.
    """
    is_new_key = lcp < layout.key_width
    doc_ids = locations["doc"].copy()
    key_indices = np.cumsum(is_new_key) - 1
    suffix_lcp = lcp[is_new_key]
    key_min_doc = np.minimum.reduceat(doc_ids, np.flatnonzero(is_new_key))
    context_order = argsort_strings(contexts)
    context_lcp = common_prefix_lengths(contexts[context_order])
    context_ranks = np.argsort(context_order)
    key_min_lookback = contexts[:, -2].copy()
    key_max_lookback = contexts[:, -1].copy()

    min_lookback = np.full(len(doc_ids), layout.slack + 1)
    max_lookback = np.full(len(doc_ids), -1)
    for lookback in range(layout.slack + 1):
        active_keys = np.flatnonzero(
            (key_min_lookback <= lookback) & (lookback <= key_max_lookback)
        )
        suffix_groups = np.cumsum(suffix_lcp < layout.length - lookback)[active_keys]
        window_groups = (
            suffix_groups << 32
            | np.cumsum(context_lcp < lookback)[context_ranks[active_keys]]
        )
        group_order = np.argsort(window_groups, kind="stable")
        members = active_keys[group_order]
        group_bounds = arrays.run_offsets(window_groups[group_order])
        group_min_doc = np.full(len(key_min_doc), np.iinfo(np.int64).max)
        group_min_doc[members] = np.repeat(
            np.minimum.reduceat(key_min_doc[members], group_bounds[:-1]),
            np.diff(group_bounds),
        )
        duplicates = np.flatnonzero(group_min_doc[key_indices] < doc_ids)
        min_lookback[duplicates], max_lookback[duplicates] = (
            np.minimum(min_lookback[duplicates], lookback),
            lookback,
        )
    has_duplicate = max_lookback >= 0
    return _spans_around(
        layout,
        locations[has_duplicate],
        min_lookback[has_duplicate],
        max_lookback[has_duplicate],
    )


def _spans_around(
    layout: _WindowLayout,
    locations: np.ndarray,
    min_lookback: np.ndarray,
    max_lookback: np.ndarray,
) -> np.ndarray:
    """Return the byte span covered by each anchor's windows. It is contiguous, since they all contain the k-gram."""
    spans = np.empty(len(locations), _SPAN_DTYPE)
    spans["doc"], spans["start"] = (
        locations["doc"],
        locations["position"] - max_lookback,
    )
    spans["end"] = locations["position"] - min_lookback + layout.length
    return spans


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sort spans and merge overlapping or adjacent ones within each document."""
    doc_ids, ranks = np.unique(spans["doc"], return_inverse=True)
    starts = np.sort(ranks << 32 | spans["start"])
    ends = np.sort(ranks << 32 | spans["end"])
    is_gap = np.ones(len(spans) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    merged = np.empty(len(starts), _SPAN_DTYPE)
    merged["doc"], merged["start"], merged["end"] = (
        doc_ids[starts >> 32],
        starts & 0xFFFFFFFF,
        ends & 0xFFFFFFFF,
    )
    return merged


def _remove_spans(chunk: pa.RecordBatch) -> Columns:
    texts = Texts.of(chunk["text"])
    packed = chunk["spans"].flatten().to_numpy()
    spans = np.empty(len(packed), _SPAN_DTYPE)
    spans["doc"] = arrays.lengths_to_segment_ids(
        chunk["spans"].value_lengths().fill_null(0).to_numpy()
    )
    spans["start"], spans["end"] = packed >> 32, packed & 0xFFFFFFFF
    spans = _merge_spans(spans)
    doc_indices, starts, ends = (
        spans[name].astype(np.int64) for name in _SPAN_DTYPE.names
    )

    bounds = (
        np.column_stack([starts, ends]) + texts.offsets[doc_indices, None]
    ).ravel()
    segment_lengths = np.diff(bounds, prepend=0, append=len(texts.data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
    kept_texts = Texts(
        texts.data[keep_mask],
        texts.offsets - arrays.lengths_to_offsets(ends - starts)[offsets],
    )
    removed_spans = arrays.to_list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), offsets
    )
    return [chunk["doc_id"], texts.lengths, removed_spans, kept_texts.to_binary()]
