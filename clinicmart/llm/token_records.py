"""Read and write token ids as length-delimited record files, with an offset index for random access.

A folder contains ``manifest``, a Parquet table with one row per shard, and two files for each shard:

``NAME.records``
    Per document: the payload's length (uint64), its masked CRC-32 (uint32), the payload, and the
    payload's masked CRC-32. The payload is the ``doc_id`` (int64) followed by the token ids.
``NAME.index``
    The byte offset of each record, followed by the end-of-file offset (uint64).

All numbers are little-endian. Token ids use two bytes if the vocabulary fits, and four otherwise.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import chain, groupby, pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64
from tokenizers import Tokenizer

from clinicmart.llm import arrays
from clinicmart.llm.tasks import (
    BATCH_BYTES,
    Batches,
    Columns,
    select_documents,
    map_partitions,
    store,
    iter_text_chunks,
)
from clinicmart.runtime.files import Files

MAX_CACHED_WORDS = 1_000_000

_READ_BYTES = 4 * 2**20
_HEADER = struct.Struct("<QI")
_DOC_ID = struct.Struct("<q")
_CHECKSUM = struct.Struct("<I")
_FRAME_BYTES = _HEADER.size + _DOC_ID.size + _CHECKSUM.size
_SPACING_PROBE = "It's  a test,\n\tof 12 spaces . Ünïcode! "


class CorruptRecordError(ValueError):
    """Raised when a record fails length or checksum validation."""


class TokenEncoder:
    """Encodes texts with a ``tokenizers`` file and appends ``end_id`` to each.

    If the tokenizer discards whitespace, words can be encoded independently, so each distinct word is
    encoded once and cached. Otherwise, each text is tokenized in full.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._end_id = end_id
        tokenizer = self._load()
        text_encoding, *word_encodings = tokenizer.encode_batch(
            [_SPACING_PROBE, *_SPACING_PROBE.split()], add_special_tokens=False
        )
        self._by_word = text_encoding.ids == [
            token_id for encoding in word_encodings for token_id in encoding.ids
        ]
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))
        self.id_bytes = 2 if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else 4

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. Nulls are treated as empty."""
        texts = texts.cast(pa.string()).fill_null("")
        if self._by_word:
            words = pc.ascii_split_whitespace(texts)
            dict_encoded = words.values.dictionary_encode()
            token_lists = self._look_up(dict_encoded.dictionary).take(
                dict_encoded.indices
            )
            offsets = token_lists.offsets.to_numpy()[words.offsets.to_numpy()]
        else:
            token_lists = self._tokenize(texts.to_pylist())
            offsets = token_lists.offsets.to_numpy()
        token_ids = np.insert(token_lists.values.to_numpy(), offsets[1:], self._end_id)
        return token_ids.astype(f"<u{self.id_bytes}"), offsets + np.arange(len(offsets))

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = self._load()
        if self._by_word:
            # Words never contain a newline, so it is a safe delimiter for batching words into one call.
            tokenizer.add_special_tokens(["\n"])
        return tokenizer

    def _tokenize(self, texts: list[str]) -> pa.ListArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return pa.array(
            [np.array(encode([text])[0].ids, np.uint32) for text in texts],
            pa.list_(pa.uint32()),
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        word_batches = [
            "\n".join([*new_words[start : start + 256].to_pylist(), ""])
            for start in range(0, len(new_words), 256)
        ]
        token_ids = self._tokenize(word_batches).values.to_numpy()
        is_delimiter = token_ids == self._tokenizer.token_to_id("\n")
        ends = np.flatnonzero(is_delimiter) - np.arange(len(new_words))
        token_lists = pa.concat_arrays(
            [
                self._word_ids,
                arrays.to_list_array(token_ids[~is_delimiter], np.append(0, ends)),
            ]
        )
        if len(token_lists) <= MAX_CACHED_WORDS:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                token_lists,
            )
        return token_lists.take(cache_indices)


def write_token_records(
    df: DataFrame,
    encoder: TokenEncoder,
    folder: str,
    shards: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, write the records to a new ``folder`` by ascending document id, and return the manifest.

    Tasks write through PyArrow, which must have access to the folder. Files are renamed into place only
    when complete and the manifest is written last, so failed or duplicate task attempts are safe.
    ``shards`` defaults to one per shuffle partition.

    Null or empty text produces only the end token. Rows with a null id are dropped; rows with duplicate ids
    are all written, ordered by text. Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = df.sparkSession
    files = Files(df.sparkSession)
    if files.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    files.make_folder(folder)
    documents = select_documents(df, id_column, text_column).where(
        col("doc_id").isNotNull()
    )
    partitioned_df = (
        documents.repartitionByRange(shards, "doc_id")
        if shards
        else documents.repartitionByRange("doc_id")
    )

    write_shard = partial(
        _write_shard, spark.sparkContext.broadcast(encoder), _qualify_uri(spark, folder)
    )
    schema = "shard int, id_bytes int, n_records bigint, n_tokens bigint"
    shard_stats = store(
        map_partitions(
            partitioned_df.sortWithinPartitions("doc_id", "text"), write_shard, schema
        )
    )
    # There is only one row per task, so an unpartitioned window is safe.
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("shard"))
    shard_stats.withColumn("start", cumulative_tokens - col("n_tokens")).write.parquet(
        f"{folder}/manifest"
    )
    return spark.read.parquet(f"{folder}/manifest")


def read_token_records(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Read and validate all records, returning ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids_crc32`` is the CRC-32 of the token ids as 4-byte integers, regardless of their stored width. It
    allows comparing two exports without transferring the ids; pass ``with_ids=False`` to omit them.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    schema = (
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
        + ", ids array<int>" * with_ids
    )
    return map_partitions(
        _repartition_by_shard_count(manifest),
        partial(_read_shards, _qualify_uri(spark, folder), with_ids),
        schema,
    )


def read_shuffled(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """Read each record's ``doc_id`` and ``ids`` in a seeded random order. Only index entries go through the shuffle."""
    uri = _qualify_uri(spark, folder)
    manifest = spark.read.parquet(f"{folder}/manifest")
    schema = "shard int, id_bytes int, offset bigint, size bigint"
    entries = map_partitions(
        _repartition_by_shard_count(manifest), partial(_list_index_entries, uri), schema
    )
    sort_keys = [xxhash64(lit(seed), "shard", "offset"), "shard", "offset"]
    shuffled_entries = entries.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return map_partitions(
        shuffled_entries, partial(_fetch_records, uri), "doc_id bigint, ids array<int>"
    )


def frame_record(payload: bytes) -> bytes:
    """Wrap a payload with a checksummed length header and a trailing payload checksum."""
    header = _HEADER.pack(len(payload), _masked_crc(len(payload).to_bytes(8, "little")))
    return header + payload + _CHECKSUM.pack(_masked_crc(payload))


def unframe_record(record: bytes) -> bytes:
    """Validate a complete record's length and checksums, and return its payload."""
    if len(record) < _HEADER.size + _CHECKSUM.size:
        raise CorruptRecordError("A record is cut short")
    payload = record[_HEADER.size : -_CHECKSUM.size]
    if _HEADER.unpack_from(record) != (len(payload), _masked_crc(record[:8])):
        raise CorruptRecordError("A record's length is damaged")
    if _CHECKSUM.unpack(record[-_CHECKSUM.size :]) != (_masked_crc(payload),):
        raise CorruptRecordError("A record's payload is damaged")
    return payload


def _masked_crc(data: bytes) -> int:
    """Return the CRC-32, rotated and offset so that it stays reliable for data with embedded checksums."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def _qualify_uri(spark: SparkSession, folder: str) -> str:
    fs, path = Files(spark).locate(folder)
    return fs.makeQualified(path).toUri().toASCIIString()


def _resolve_shard_path(uri: str, shard: int) -> tuple[FileSystem, str]:
    fs, folder = FileSystem.from_uri(uri)
    return fs, f"{folder}/shard-{shard:06d}"


def _repartition_by_shard_count(manifest: DataFrame) -> DataFrame:
    return manifest.repartition(max(manifest.count(), 1))


def _write_shard(
    broadcast_encoder: Broadcast, uri: str, batches: Batches
) -> Iterator[Columns]:
    chunks = iter_text_chunks(batches, BATCH_BYTES)
    if (first_chunk := next(chunks, None)) is None:
        return
    encoder = broadcast_encoder.value
    shard = TaskContext.get().partitionId()
    fs, path = _resolve_shard_path(uri, shard)
    temp_prefix = f"{path}.{uuid4().hex}"
    record_sizes = []
    num_tokens = 0
    with fs.open_output_stream(f"{temp_prefix}.records-draft") as output:
        for chunk in chain([first_chunk], chunks):
            token_ids, offsets = encoder.encode(chunk["text"])
            doc_ranges = zip(
                chunk["doc_id"].to_pylist(), pairwise(offsets.tolist()), strict=True
            )
            records = [
                frame_record(_DOC_ID.pack(doc_id) + token_ids[start:end].tobytes())
                for doc_id, (start, end) in doc_ranges
            ]
            output.write(b"".join(records))
            record_sizes.append(np.fromiter(map(len, records), np.int64))
            num_tokens += len(token_ids)
    index = arrays.lengths_to_offsets(np.concatenate(record_sizes))
    with fs.open_output_stream(f"{temp_prefix}.index-draft") as output:
        output.write(index.astype("<u8").tobytes())
    for extension in ("records", "index"):
        fs.move(f"{temp_prefix}.{extension}-draft", f"{path}.{extension}")
    yield [[shard], [encoder.id_bytes], [len(index) - 1], [num_tokens]]


def _read_index(uri: str, shard: dict) -> np.ndarray:
    fs, path = _resolve_shard_path(uri, shard["shard"])
    with fs.open_input_file(f"{path}.index") as source:
        content = source.read()
    if len(content) != 8 * (shard["n_records"] + 1):
        raise CorruptRecordError(
            f"{path}.index does not list {shard['n_records']} records"
        )
    return np.frombuffer(content, "<i8")


def _parse_record(record: bytes, id_bytes: int) -> tuple[int, np.ndarray]:
    payload = unframe_record(record)
    return _DOC_ID.unpack_from(payload)[0], np.frombuffer(
        payload, f"<u{id_bytes}", offset=_DOC_ID.size
    ).astype("<i4")


def _read_shards(uri: str, with_ids: bool, batches: Batches) -> Iterator[Columns]:
    for shard in (row for batch in batches for row in batch.to_pylist()):
        fs, path = _resolve_shard_path(uri, shard["shard"])
        index = _read_index(uri, shard)
        token_offsets = (
            shard["start"]
            + (index - _FRAME_BYTES * np.arange(len(index))) // shard["id_bytes"]
        )
        with fs.open_input_stream(f"{path}.records", buffer_size=_READ_BYTES) as source:
            for start, end in pairwise(arrays.run_offsets(index[:-1] // _READ_BYTES)):
                record_sizes = np.diff(index[start : end + 1]).tolist()
                doc_ids, token_ids = zip(
                    *(
                        _parse_record(source.read(size), shard["id_bytes"])
                        for size in record_sizes
                    ),
                    strict=True,
                )
                summary = [
                    list(doc_ids),
                    token_offsets[start:end],
                    list(map(len, token_ids)),
                    list(map(zlib.crc32, token_ids)),
                ]
                yield summary + [list(token_ids)] * with_ids


def _list_index_entries(uri: str, batches: Batches) -> Iterator[Columns]:
    for shard in (row for batch in batches for row in batch.to_pylist()):
        index = _read_index(uri, shard)
        num_records = shard["n_records"]
        yield [
            np.full(num_records, shard["shard"]),
            np.full(num_records, shard["id_bytes"]),
            index[:-1],
            np.diff(index),
        ]


def _fetch_records(uri: str, batches: Batches) -> Iterator[Columns]:
    """Fetch records in chunks of about ``_READ_BYTES``, opening each required shard once per chunk."""
    for batch in batches:
        for start, end in pairwise(
            arrays.run_offsets(
                arrays.lengths_to_offsets(batch["size"].to_numpy())[:-1] // _READ_BYTES
            )
        ):
            entries = batch[start:end].to_pylist()
            records = [None] * len(entries)
            sorted_entries = sorted(
                enumerate(entries),
                key=lambda item: (item[1]["shard"], item[1]["offset"]),
            )
            for shard, shard_entries in groupby(
                sorted_entries, key=lambda item: item[1]["shard"]
            ):
                fs, path = _resolve_shard_path(uri, shard)
                with fs.open_input_file(f"{path}.records") as source:
                    for position, entry in shard_entries:
                        records[position] = _parse_record(
                            source.read_at(entry["size"], entry["offset"]),
                            entry["id_bytes"],
                        )
            yield [list(column) for column in zip(*records, strict=True)]
