"""Shuffle many small records as a few compressed messages, one per non-empty bucket in each task.

As individual Spark rows, records of a few bytes would take several times their own size.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from clinicmart.llm import arrays
from clinicmart.llm.tasks import Columns, map_groups

REPLY_SCHEMA = "shard bigint, replies binary, size bigint"

_REPLY_DTYPE = np.dtype([("doc", "<i8"), ("value", "<i8")])


def batch_records(
    chunks: Iterable[np.ndarray], batch_size: int
) -> Iterator[np.ndarray]:
    """Concatenate chunks into batches of about ``batch_size`` records."""
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk.view(np.uint8))
        count += len(chunk)
        if count >= batch_size:
            batch = np.concatenate(buffer)
            buffer = []
            count = 0
            yield batch.view(chunk.dtype)
    if count:
        yield np.concatenate(buffer).view(chunk.dtype)


def partition_by_bucket(hashes: np.ndarray, n_buckets: int) -> dict[int, np.ndarray]:
    """Map each non-empty bucket to the indices of its records, preserving input order."""
    buckets = ((hashes >> np.uint64(32)) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    return {
        int(buckets[order[start]]): order[start:end]
        for start, end in pairwise(arrays.run_offsets(buckets[order]))
    }


def pack(records: np.ndarray) -> bytes:
    """Compress fixed-width records, transposing them into byte planes first so that high-order zeros compress well."""
    planes = (
        np.ascontiguousarray(records)
        .view(np.uint8)
        .reshape(len(records), records.itemsize)
        .T
    )
    return zstandard.compress(planes.tobytes(), 1)


def unpack(messages: Iterable[pa.Scalar], dtype: np.dtype) -> np.ndarray:
    """Decompress messages produced by :func:`pack` and concatenate their records."""
    payloads = (
        np.frombuffer(zstandard.decompress(message.as_py()), np.uint8)
        for message in messages
    )
    planes = np.hstack(
        [payload.reshape(np.dtype(dtype).itemsize, -1) for payload in payloads]
    )
    return planes.T.copy().reshape(-1).view(dtype)


def pack_replies(n_shards: int, doc_ids: np.ndarray, values: np.ndarray) -> Columns:
    """Pack (document id, value) pairs into :data:`REPLY_SCHEMA` columns, with one message per document shard."""
    replies = np.empty(len(doc_ids), _REPLY_DTYPE)
    replies["doc"], replies["value"] = doc_ids, values
    replies = replies.take(np.argsort(doc_ids))
    shards = partition_by_bucket(arrays.mix64(replies["doc"]), n_shards)
    return [
        list(shards),
        [pack(replies.take(indices)) for indices in shards.values()],
        list(map(len, shards.values())),
    ]


def gather_replies(replies: DataFrame, output_column: str) -> DataFrame:
    """Return one row per ``doc_id`` that has replies, with its values collected into ``output_column``."""
    schema = f"doc_id bigint, {output_column} array<bigint>"
    return map_groups(
        replies.select("shard", "replies"), ["shard"], _unpack_replies, schema
    )


def _unpack_replies(shard: pa.Table) -> Columns:
    replies = unpack(shard["replies"], _REPLY_DTYPE)
    replies = replies.take(np.argsort(replies["doc"]))
    offsets = arrays.run_offsets(replies["doc"])
    return [
        replies["doc"][offsets[:-1]],
        arrays.to_list_array(replies["value"].copy(), offsets),
    ]
