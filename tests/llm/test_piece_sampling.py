"""Tests for SentencePiece segmentation sampling, checked against exhaustive enumeration."""

import math
from collections import Counter
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

from clinicmart.llm import queries
from clinicmart.llm.piece_lattice import PieceVocabulary
from clinicmart.llm.piece_sampling import sample_segmentations, with_decoded_text
from clinicmart.runtime.literals import create_literal_table
from tests.llm.support import documents, random_prose
from tests.support import assert_follows_weights, group_rows, read_stored_rows


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary(
        queries.tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE), alpha=0.1
    )


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    )


def all_segmentations(text, vocabulary, processor):
    def segment(suffix):
        if not suffix:
            yield ()
        for size in range(1, len(suffix) + 1):
            if piece_id := processor.piece_to_id(suffix[:size]):
                yield from (
                    (piece_id, *tail_ids) for tail_ids in segment(suffix[size:])
                )

    weights = {
        ids: math.exp(vocabulary.weights[list(ids)].sum())
        for ids in segment(processor.normalize(text))
    }
    total = sum(weights.values())
    return {ids: weight / total for ids, weight in weights.items()}


def test_requesting_excess_samples_returns_each_segmentation_once(
    spark, vocabulary, processor
):
    expected = all_segmentations("to be, or", vocabulary, processor)
    actual = sample_segmentations(
        documents(spark, ["to be, or"]), vocabulary, len(expected) + 5
    ).collect()
    assert [row.sample for row in actual] == list(range(len(expected)))
    assert {
        tuple(row.ids): math.exp(row.log_probability) for row in actual
    } == pytest.approx(expected)
    assert {row.log_inclusion for row in actual} == {0}


def test_distribution_matches_sampling_without_replacement(
    spark, vocabulary, processor
):
    probs = all_segmentations("the in", vocabulary, processor)
    samples = sample_segmentations(
        documents(spark, ["the in"] * 6000), vocabulary, 3
    ).collect()
    by_sample = group_rows(samples, lambda row: row.sample)
    assert_follows_weights([tuple(row.ids) for row in by_sample[0]], probs)
    second_draw_probs = {
        ids: sum(
            p * prob / (1 - p) for first_ids, p in probs.items() if first_ids != ids
        )
        for ids, prob in probs.items()
    }
    assert_follows_weights([tuple(row.ids) for row in by_sample[1]], second_draw_probs)

    estimate = (
        sum(
            len(row.ids) * math.exp(row.log_probability - row.log_inclusion)
            for row in samples
        )
        / 6000
    )
    assert estimate == pytest.approx(
        sum(len(ids) * prob for ids, prob in probs.items()), rel=0.04
    )


def test_samples_depend_only_on_seed_id_and_text(spark, vocabulary):
    rng = Random(0)
    rows = [(doc_id, random_prose(rng, 30)) for doc_id in range(20)]

    def collect_samples(df, seed):
        return sorted(
            (row.doc_id, row.sample, row.ids)
            for row in sample_segmentations(df, vocabulary, 3, seed).collect()
        )

    baseline = collect_samples(documents(spark, rows[:10]), 1)
    assert (
        baseline
        == collect_samples(documents(spark, rows[::-1]).coalesce(1), 1)[:30]
        != collect_samples(documents(spark, rows[:10]), 2)
    )


def test_edge_case_texts_round_trip(spark, vocabulary, processor):
    texts = [
        None,
        "",
        " ",
        "  two  spaces \n\t",
        "<s> <0x41>",
        "ﬁ語𝔘🙂\0",
        "▁mark",
        "a" * 3000,
        random_prose(Random(1), 60_000),
    ]
    df = documents(
        spark,
        [*enumerate(texts), (None, "no id"), (3, texts[3])],
        "ids",
        "seed",
        "sample",
    )
    actual = with_decoded_text(
        sample_segmentations(df, vocabulary), vocabulary
    ).collect()
    assert Counter(row.doc_id for row in actual) == {
        0: 1,
        1: 1,
        5: 1,
        3: 4,
    } | dict.fromkeys([None, 2, 4, 6, 7, 8], 2)
    assert len({(row.doc_id, tuple(row.ids)) for row in actual}) == len(actual) - 2
    for row in actual:
        text = "no id" if row.doc_id is None else texts[row.doc_id] or ""
        assert row.round_trip and row.text == text == processor.decode(row.ids)
        assert row.log_probability <= 0 and -math.inf < row.log_inclusion <= 0
    assert sample_segmentations(documents(spark, []), vocabulary).collect() == []


def test_decoding_handles_null_special_and_invalid_ids(spark, vocabulary, processor):
    id_lists = [
        None,
        [],
        [1, *processor.encode("Hello wörld"), 2],
        [99_999, None],
        [processor.piece_to_id("<0xC3>")],
    ]
    decoded_df = with_decoded_text(
        create_literal_table(spark, [(ids,) for ids in id_lists], "ids array<int>"),
        vocabulary,
    )
    assert [row.text for row in decoded_df.collect()] == [
        "",
        "",
        "Hello wörld",
        "⁇  ⁇ ",
        "�",
    ]


def test_piece_segmentations_query_encodes_every_document(spark, tiny_dir, processor):
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(tiny_dir, "documents")
    }
    actual = queries.piece_segmentations(spark, tiny_dir).collect()
    assert sorted((row.doc_id, processor.decode(row.ids)) for row in actual) == sorted(
        [*texts.items()] * 2
    )
