"""Tests for PII detection, redaction and the CRF tagger. All names, numbers and credentials are synthetic."""

import re
from hashlib import sha256
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clinicmart.llm import queries
from clinicmart.llm.crf import CONTEXT_OFFSETS, LinearChainCRF, fit_crf, viterbi
from clinicmart.llm.pii import (
    fit_tagger,
    find_structured_pii,
    redact_pii,
    with_pii_spans,
)
from clinicmart.llm.pii_examples import generate_training_examples
from tests.llm.support import documents, random_prose
from tests.support import read_stored_rows

FRAGMENTS = [
    "a",
    "_",
    "@",
    "b.c",
    ".",
    "-",
    " ",
    "+",
    "(",
    "1",
    "25",
    "256",
    "0.0",
    "4111",
    "1111 1111",
    "5550100",
]


def expected_pii_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(match):
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(extract_digits(match)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(generate_training_examples(spark))


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_structured_pii_matches_reference_regexes(text):
    assert find_structured_pii(text) == expected_pii_spans(text)


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 1, 6, 9, 15])
    emissions = rng.normal(size=(15, 3))
    transitions = rng.normal(size=(3, 3))

    def find_best_labels(start, end):
        def score(labels):
            return emissions[range(start, end), labels].sum() + sum(
                transitions[label_pair] for label_pair in pairwise((0, *labels, 0))
            )

        return max(map(list, product(range(3), repeat=end - start)), key=score)

    assert viterbi(emissions, transitions, offsets).tolist() == sum(
        (find_best_labels(*span) for span in pairwise(offsets)), []
    )


def test_decoding_with_background_pruning_matches_full_viterbi():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(len(CONTEXT_OFFSETS), 9, 4)) + [0.6, 0, 0, 0]
    model = LinearChainCRF(scores, rng.normal(size=(4, 4)))
    shapes = rng.integers(1, 9, 3000)
    offsets = np.array([0, *np.sort(rng.integers(0, 3000, 200)), 3000])
    labels = model.decode(shapes, offsets)
    assert (
        labels.any()
        and (
            labels
            == viterbi(model.emissions(shapes, offsets), model.transitions, offsets)
        ).all()
    )


def test_transitions_propagate_labels_beyond_context_window():
    shapes = np.array(([1] + [3] * 12 + [2] + [3] * 12) * 20)
    labels = np.array(([1] * 13 + [2] * 13) * 20)
    offsets = np.arange(0, 521, 13)
    assert (
        fit_crf(shapes, labels, offsets, np.eye(4), 3).decode(shapes, offsets) == labels
    ).all()


def test_held_out_accuracy(spark, tagger):
    rows = with_pii_spans(
        generate_training_examples(spark, 20, seed=99), tagger, name="found"
    ).collect()
    is_correct = [
        [span for span in row.found if span.kind in tagger.kinds] == row.spans
        for row in rows
    ]
    assert np.mean(is_correct) > 0.95


def test_redacts_pii_and_handles_edge_case_rows(spark, tagger):
    prose = random_prose(Random(0), 100_000)
    cases = {
        "Écrivez à jo@mail.example ou +1 (555) 555-0100 svp": "Écrivez à [EMAIL] ou [PHONE] svp",
        "card 4111 1111 1111 1111, not 4111 1111 1111 1112": "card [CARD], not 4111 1111 1111 1112",
        "from 192.0.2.7 and 192.0.2.700, or +1.2.3.4 555 0100": "from [IP] and 192.0.2.700, or [PHONE]",
        "ask Dr. Éloise Vantry at 12 Birchel Street for it": "ask Dr. [NAME] at [ADDRESS] for it",
        "set password=3fa9c1d07be2445a91 and go": "set password=[SECRET] and go",
        "Licensed under the Example License, Version 2.0.": "Licensed under the Example License, Version 2.0.",
        f"{prose} a@b.example": f"{prose} [EMAIL]",
        "7" * 100_000
        + " "
        + "x" * 100_000
        + "@": "7" * 100_000
        + " "
        + "x" * 100_000
        + "@",
        "": "",
        None: None,
    }
    df = documents(spark, [(None, text) for text in [*cases, *cases]], "spans")
    assert redact_pii(df, tagger).collect() == [
        (None, text, "spans") for text in [*cases.values()] * 2
    ]
    spans = [row.spans for row in with_pii_spans(df, tagger).collect()]
    assert spans[0] == [("email", 10, 25), ("phone", 29, 46)] and spans[-2:] == [[], []]


def test_handles_empty_input_and_empty_training_set(spark, tagger):
    assert with_pii_spans(documents(spark, []), tagger).collect() == []
    untrained_tagger = fit_tagger(generate_training_examples(spark, 0))
    assert with_pii_spans(
        documents(spark, ["Dr. Vantry, a@b.example"]), untrained_tagger
    ).first().spans == [("email", 12, 23)]


def test_personal_data_spans_query_reports_structured_pii_without_false_positives(
    spark, data_dir
):
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(data_dir, "documents")
    }
    actual = queries.personal_data_spans(spark, data_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for row in actual:
        spans = expected_pii_spans(texts[row.doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert row.spans == serialized or re.search(
            "password=|token = |AKIA", texts[row.doc_id]
        )
