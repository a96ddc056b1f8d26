"""End-to-end tests for the corpus pipeline. The insults and the email address are synthetic."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from clinicmart.llm import queries
from tests.llm.support import random_prose

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_chars": pa.int64(),
        "score": pa.string(),
    }
)
LABELS = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
BENCHMARK = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def store_corpus(corpus_dir, document_rows, label_rows, benchmark_rows):
    tables = {
        "documents": (
            DOCUMENTS,
            [
                (doc_id, text, text and len(text) or 0, "own")
                for doc_id, text in document_rows
            ],
        ),
        "labels": (LABELS, label_rows),
        "benchmark": (BENCHMARK, benchmark_rows),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(
            pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows], schema
            ),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    )


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, processor):
    rng = Random(0)
    texts = {
        i: random_prose(rng, 90) + " idiot moron idiot" * (i % 4 == 0)
        for i in range(200)
    }
    benchmark_text = random_prose(rng, 20)
    texts |= {
        300: texts[1],
        301: texts[2] + " extra",
        302: f"{random_prose(rng, 50)} {benchmark_text}",
        303: "Write to jo@mail.example today.",
        304: None,
    }
    rows = [*texts.items(), (5, texts[5]), (None, "no id")]
    corpus_dir = store_corpus(
        tmp_path,
        rows,
        [(i, int(i % 4 == 0)) for i in range(200)],
        [(1, benchmark_text)],
    )

    docs_df, dropped_ids = queries.read_corpus_table(spark, corpus_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == DOCUMENTS.names
        input_rows = docs_df.collect()
        stage(spark, docs_df, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        docs_df = spark.read.parquet(f"{corpus_dir}/{name}")
        dropped_ids[name] = {row.doc_id for row in input_rows} - {
            row.doc_id for row in docs_df.collect()
        }

    assert list(dropped_ids.values()) == [
        set(range(0, 200, 4)),
        {300, 301, None},
        {302},
        set(),
        set(),
    ]
    assert (303, "Write to [EMAIL] today.", 23, "own") in input_rows and len(
        input_rows
    ) == 152
    assert {(row.doc_id, processor.decode(row.ids)) for row in docs_df.collect()} == {
        (row.doc_id, row.text or "") for row in input_rows
    }


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, store_corpus(tmp_path, [], [], [])).collect() == []
    )
