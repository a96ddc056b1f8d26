"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic test data."""

from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from clinicmart.llm import deobfuscation, queries
from clinicmart.llm.deobfuscation import with_deobfuscated_text
from clinicmart.llm.texts import Texts
from clinicmart.llm.toxicity import drop_toxic, fit_toxicity_model, with_toxicity_score
from clinicmart.runtime.literals import create_literal_table
from tests.llm.support import documents, random_prose, random_words
from tests.support import read_stored_rows

INSULTS = ("idiot", "stupid", "loser", "moron")
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "$TUP!D": "stupid",
    "l o s e r": "loser",
    "m.0.r.0.n": "moron",
    "looooserrr": "loser",
    "stu-pid": "stupid",
    "| 0 5 3 r": "loser",
}


def make_labels(spark, rows):
    return create_literal_table(spark, rows, "doc_id bigint, label int")


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    texts = []
    for doc_id in range(400):
        words = [
            *random_words(rng, 60),
            "good",
            "ball",
            *rng.choices(INSULTS, k=3 * (doc_id % 4 == 0)),
        ]
        texts.append(" ".join(rng.sample(words, len(words))))
    labels = [
        *((doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)),
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return fit_toxicity_model(
        documents(spark, [*texts, None], "label"), make_labels(spark, labels)
    )


def test_deobfuscates_insults_and_preserves_plain_text(spark, model):
    plain_texts = ["a good ball!", "in 2024, 15 + 3.5", "bade $100", "é語 idiot!!!", ""]
    df = documents(
        spark,
        [
            *(f"Bako {obfuscated}, dalo" for obfuscated in OBFUSCATED_INSULTS),
            *OBFUSCATED_INSULTS,
            *plain_texts,
            None,
        ],
        "restored",
    )
    restored = [
        row.restored for row in with_deobfuscated_text(df, model.characters).collect()
    ]
    assert restored == [
        *(f"bako {word}, dalo" for word in OBFUSCATED_INSULTS.values()),
        *OBFUSCATED_INSULTS.values(),
        *plain_texts,
        "",
    ]


def test_decoder_finds_min_cost_decoding(model):
    def compute_cost(obfuscated, decoding):
        total = deobfuscation.LOOKALIKE_COST * sum(
            a != b for a, b in zip(obfuscated, decoding, strict=True)
        )
        state = 0
        for char in f"{decoding} ":
            symbol = 27 if char.isdigit() else ord(char) - 96 if char.isalpha() else 0
            total += int(model.characters.surprisal[state * 32 + symbol])
            state = (state * 32 + symbol) % 32**3 if symbol else 0
        return total

    rng = Random(1)
    words = [
        "".join(rng.choice("dlmrt") + rng.choice("0134!|") for _ in range(3))
        for _ in range(60)
    ]
    restored = (
        model.characters.restore(Texts.of(pa.array(words))).to_strings().to_pylist()
    )
    for word, decoding in zip(words, restored, strict=True):
        candidates = map(
            "".join,
            product(
                *(letter + deobfuscation.LOOKALIKES.get(letter, "") for letter in word)
            ),
        )
        assert compute_cost(word, decoding) == min(
            compute_cost(word, candidate) for candidate in candidates
        )


def test_decoder_finds_min_cost_decoding_for_long_obfuscated_runs(model):
    def find_min_cost_decodings(obfuscated):
        paths = {0: (0, {""})}
        for char in f"{obfuscated} ":
            letters = deobfuscation.LOOKALIKES.get(char, "")
            choices = [
                (char, 0),
                *((letter, deobfuscation.LOOKALIKE_COST) for letter in letters),
            ]
            choices += [("", deobfuscation.SPELLED_OUT_COST)] * (char == ".")
            prev_paths, paths = paths, {}
            for (state, (total, decodings)), (emitted, cost) in product(
                prev_paths.items(), choices
            ):
                if emitted:
                    symbol = (
                        27
                        if emitted.isdigit()
                        else ord(emitted) - 96 if emitted.isalpha() else 0
                    )
                    cost += int(model.characters.surprisal[state * 32 + symbol])
                    state = (state * 32 + symbol) % 32**3 if symbol else 0
                if state not in paths or total + cost < paths[state][0]:
                    paths[state] = total + cost, set()
                if total + cost == paths[state][0]:
                    paths[state][1].update(decoding + emitted for decoding in decodings)
        return {decoding[:-1] for decoding in paths[0][1]}

    rng = Random(4)
    leet_table = str.maketrans("oie", "013")
    texts = [
        ".".join("".join(random_words(rng, 40)).translate(leet_table))
        for _ in range(20)
    ]
    restored = (
        model.characters.restore(Texts.of(pa.array(texts))).to_strings().to_pylist()
    )
    for text, decoding in zip(texts, restored, strict=True):
        assert decoding in find_min_cost_decodings(text)


def test_decoding_is_independent_of_other_texts_in_batch(model):
    restored = (
        model.characters.restore(Texts.of(pa.array(["1d10t"] * 200)))
        .to_strings()
        .to_pylist()
    )
    assert restored == ["idiot"] * 200


def test_flags_obfuscated_insults_but_not_edge_case_rows(spark, model):
    prose = random_prose(Random(2), 50)
    toxic_texts = [
        f"{obfuscated} {prose} {obfuscated}, {obfuscated}"
        for obfuscated in OBFUSCATED_INSULTS
    ]
    clean_texts = [
        None,
        "",
        "!!!",
        prose,
        prose,
        "a" * 10**6,
        "a b " * 10**5,
        random_prose(Random(3), 200_000),
    ]
    df = documents(
        spark, [*enumerate(toxic_texts + clean_texts), (None, prose)], "score"
    )
    scores = [
        row.score for row in with_toxicity_score(df, model).drop("text").collect()
    ]
    assert [score >= 0.5 for score in scores] == [True] * len(toxic_texts) + [False] * (
        len(clean_texts) + 1
    )
    assert all(0 <= score <= 1 for score in scores)
    assert drop_toxic(df, model).collect() == df.collect()[len(toxic_texts) :]


def test_defaults_to_non_toxic_without_training_data(spark):
    model = fit_toxicity_model(documents(spark, []), make_labels(spark, []))
    assert with_toxicity_score(documents(spark, ["idiot"]), model).first().score < 0.5
    assert drop_toxic(documents(spark, []), model).collect() == []


def test_held_out_precision_and_recall(spark, data_root):
    corpus_dir = str(data_root / "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_stored_rows(corpus_dir, "labels")
    }
    scored_rows = [
        row
        for row in queries.toxicity_scores(spark, corpus_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    predicted, actual = np.array(
        [(row.predicted, labels[row.doc_id]) for row in scored_rows]
    ).T
    # Some garbled sample texts are labelled toxic but contain no toxic words, which limits recall.
    assert predicted[actual == 1].mean() > 0.9 and actual[predicted == 1].mean() > 0.95
