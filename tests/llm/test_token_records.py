"""Tests that token records preserve the tokenizer's exact IDs and order, and that corruption is detected."""

import struct
import zlib
from itertools import accumulate
from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clinicmart.llm import queries
from clinicmart.llm.token_records import (
    CorruptRecordError,
    TokenEncoder,
    frame_record,
    read_shuffled,
    read_token_records,
    unframe_record,
    write_token_records,
)
from tests.llm.support import documents, random_prose
from tests.support import read_stored_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "It's  DON'T 's 123",
    "é ́x İ ΟΔΟΣ Σ",
    "a b c\x1cd\x0be\x85f\0",
    "語" * 300,
    "x<|endoftext|>y <|startoftext|> <|ENDOFTEXT|>",
    random_prose(Random(0), 50_000),
]


def expected_records(file_name, rows, end_id=2):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(file_name))
    rows = sorted(rows, key=lambda row: (row[0], row[1] or ""))
    id_lists = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for _, text in rows
    ]
    return [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)), ids)
        for (doc_id, _), ids, start in zip(
            rows, id_lists, accumulate(map(len, id_lists), initial=0)
        )
    ]


@pytest.fixture(scope="module")
def encoder():
    return TokenEncoder(queries.tokenizer_path(queries.WORD_TOKENIZER_FILE), 2)


@pytest.mark.parametrize(
    ("file_name", "end_id"),
    [(queries.WORD_TOKENIZER_FILE, 2), ("byte_bpe_50k.json", 70_000)],
)
def test_round_trip_matches_tokenizer_output(spark, tmp_path, file_name, end_id):
    rows = [
        *zip(range(40, -50, -10), EDGE_CASE_TEXTS),
        (7, "twice"),
        (7, "twice"),
        (7, "other"),
    ]
    output_dir = str(tmp_path / "the récords")
    encoder = TokenEncoder(queries.tokenizer_path(file_name), end_id)
    manifest_df = write_token_records(
        documents(spark, [*rows, (None, "no id")], "ids", "start"),
        encoder,
        output_dir,
        shards=3,
    )
    assert manifest_df.count() == 3
    actual = sorted(
        read_token_records(spark, output_dir).collect(), key=lambda row: row.start
    )
    assert actual == expected_records(file_name, rows, end_id)


def test_cached_and_uncached_words_encode_identically():
    encoder = TokenEncoder(queries.tokenizer_path(queries.WORD_TOKENIZER_FILE), 2)
    for texts in (EDGE_CASE_TEXTS[:5], EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[3:]):
        expected = expected_records(queries.WORD_TOKENIZER_FILE, enumerate(texts))
        assert encoder.encode(pa.array(texts))[0].tolist() == [
            token for record in expected for token in record[-1]
        ]


def test_read_shuffled_returns_all_records_in_seeded_order(spark, tmp_path, encoder):
    rows = [(doc_id, f"text number {doc_id}") for doc_id in range(40)]
    output_dir = str(tmp_path)
    write_token_records(documents(spark, rows), encoder, output_dir, shards=4)
    baseline, same_seed_rows, other_seed_rows = (
        read_shuffled(spark, output_dir, seed).collect() for seed in (1, 1, 2)
    )
    assert baseline == same_seed_rows != other_seed_rows
    assert (
        baseline
        != sorted(baseline)
        == [
            (record[0], record[-1])
            for record in expected_records(queries.WORD_TOKENIZER_FILE, rows)
        ]
    )
    with pytest.raises(FileExistsError):
        write_token_records(documents(spark, rows), encoder, output_dir)


def test_unframe_record_detects_truncation_and_bit_flips():
    # The record is synthetic and deliberately corrupted.
    record = frame_record(b"payload")
    assert unframe_record(record) == b"payload"
    for offset in range(len(record)):
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                unframe_record(corrupted)


def test_handles_empty_input(spark, tmp_path, encoder):
    assert (
        write_token_records(documents(spark, []), encoder, str(tmp_path)).count() == 0
    )
    assert read_token_records(spark, str(tmp_path)).collect() == []


def test_token_record_export_query_lists_written_records(spark, tiny_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_stored_rows(tiny_dir, "documents")
    ]
    expected = [
        record[:-1] for record in expected_records(queries.WORD_TOKENIZER_FILE, rows)
    ]
    assert sorted(queries.token_record_export(spark, tiny_dir).collect()) == expected
