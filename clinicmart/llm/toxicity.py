"""Toxicity scoring that is robust to obfuscated spelling.

Texts are first deobfuscated by :mod:`clinicmart.llm.deobfuscation`. A lexicon trained on labelled examples
then assigns a weight to each word, and logistic regression converts the maximum passage weight and
the overall weight density into a probability.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from clinicmart.llm import arrays
from clinicmart.llm.deobfuscation import CharacterModel, fit_character_model
from clinicmart.llm.tasks import (
    Columns,
    select_documents,
    map_chunks,
    store,
    make_text_udf,
)
from clinicmart.llm.texts import Texts, Words

MAX_TRAINING_ROWS = 50_000
MAX_TERMS = 20_000
STEM_LENGTHS = (4, 5, 6, 7)
MIN_PRECISION = 0.4
PASSAGE_WORDS = 200
NUM_FOLDS = 5

_COUNT_BYTES = 4 * 2**20
_CONFIDENCE = 2.0


@dataclass(frozen=True)
class Lexicon:
    """Toxicity weights for whole words and for prefix stems such as ``idio*``.

    ``weights`` has one row per term. Column ``i`` is trained with fold ``i`` held out, and the
    last column is trained on all examples.
    """

    terms: pa.Array
    weights: np.ndarray

    def evidence(self, words: Words, folds: np.ndarray | int = NUM_FOLDS) -> np.ndarray:
        """Return each text's features: intercept, log1p of max passage weight, and log1p of weight per 100 words."""
        encoded_words = words.strings().dictionary_encode()
        term_indices = (
            pc.index_in(_extract_terms(encoded_words.dictionary), self.terms)
            .fill_null(-1)
            .to_numpy()
        )
        term_indices = term_indices.reshape(len(STEM_LENGTHS) + 1, -1)
        word_ids = encoded_words.indices.to_numpy()
        hits = np.flatnonzero((term_indices >= 0).any(axis=0)[word_ids])
        term_indices = term_indices[:, word_ids[hits]]
        text_indices = arrays.segment_ids_at(words.offsets, hits)
        fold_indices = np.broadcast_to(folds, words.counts.shape)[text_indices]
        weights = np.where(
            term_indices >= 0, self.weights[term_indices, fold_indices], 0
        ).max(axis=0)

        prefix_sums = np.append(0, np.cumsum(weights))
        offsets = np.searchsorted(hits, words.offsets)
        passage_ends = np.minimum(
            np.searchsorted(hits, hits + PASSAGE_WORDS), offsets[text_indices + 1]
        )
        max_passage_weights = arrays.reduce_segments(
            np.maximum,
            prefix_sums[passage_ends] - prefix_sums[:-1],
            offsets,
            np.float64,
        )
        density = 100 * np.diff(prefix_sums[offsets]) / np.maximum(words.counts, 100)
        return np.column_stack(
            [np.ones(len(density)), np.log1p(max_passage_weights), np.log1p(density)]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier: character model, lexicon and logistic regression coefficients."""

    characters: CharacterModel
    lexicon: Lexicon
    coefficients: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        words = Words.of(self.characters.restore(Texts.of(texts)))
        return pa.array(_sigmoid(self.lexicon.evidence(words) @ self.coefficients))


def fit_toxicity_model(
    df: DataFrame,
    labels_df: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_TERMS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit the character model on all of ``df``, and the classifier on ids with a 0 or 1 ``label`` in ``labels_df``.

    At most ``max_training_rows`` labels are sampled by hash, and the lexicon keeps the ``max_terms``
    highest-confidence terms. The logistic regression is fitted on out-of-fold lexicon features.
    An id with conflicting labels is treated as toxic. Without toxic examples, no text scores as toxic.
    """
    character_model = fit_character_model(df, text_column)
    broadcast_model = df.sparkSession.sparkContext.broadcast(character_model)

    valid_labels_df = labels_df.select(
        labels_df[id_column].cast("bigint").alias("doc_id"),
        labels_df["label"].cast("int").alias("label"),
    )
    valid_labels_df = (
        valid_labels_df.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sample_df = valid_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_training_rows
    )
    labelled_df = select_documents(df, id_column, text_column).join(
        broadcast(sample_df), "doc_id"
    )
    schema = "doc_id bigint, label int, family bigint, text string"
    deobfuscated_df = store(
        map_chunks(
            labelled_df,
            lambda batch: _reconstruct_examples(broadcast_model.value, batch),
            schema,
        )
    )

    # Deduplicate by family and label, or copies of one toxic text would make all its rare words look toxic.
    representatives_df = deobfuscated_df.groupBy("family", "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    examples_df = deobfuscated_df.join(
        broadcast(representatives_df.select("doc_id")), "doc_id", "left_semi"
    )
    examples_df = examples_df.withColumn("fold", pmod(F.hash("family"), lit(NUM_FOLDS)))
    lexicon = _fit_lexicon(examples_df, max_terms)

    calibration_table = map_chunks(
        examples_df,
        partial(_extract_calibration_features, lexicon),
        "label int, evidence array<double>",
    ).toArrow()
    features = pc.list_flatten(calibration_table["evidence"]).to_numpy().reshape(-1, 3)
    return ToxicityModel(
        character_model,
        lexicon,
        _fit_logistic_regression(features, calibration_table["label"].to_numpy()),
    )


def with_toxicity_score(
    df: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    output_column: str = "score",
) -> DataFrame:
    """Add or replace ``output_column`` with a 0 to 1 score for the whole text. Null is scored as an empty string."""
    return df.withColumn(
        output_column, _build_scoring_udf(df, model)(df[text_column].cast("string"))
    )


def drop_toxic(
    df: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows that score below ``threshold``, preserving all columns. Duplicate rows are all kept or all dropped."""
    return df.where(
        _build_scoring_udf(df, model)(df[text_column].cast("string")) < threshold
    )


def _build_scoring_udf(
    df: DataFrame, model: ToxicityModel
) -> Callable[[Column], Column]:
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    return make_text_udf(
        df.sparkSession, lambda texts: broadcast_model.value.predict(texts), "double"
    )


def _reconstruct_examples(
    character_model: CharacterModel, batch: pa.RecordBatch
) -> Columns:
    """Deobfuscate each text and set ``family`` to its max word-trigram hash, which near-duplicates usually share."""
    deobfuscated = character_model.restore(Texts.of(batch["text"]))
    words = Words.of(deobfuscated)
    trigram_counts = np.maximum(words.counts - 2, 0)
    trigram_hashes = arrays.ngram_hashes(words.hashes, 3)[
        arrays.ranges(words.offsets[:-1], trigram_counts)
    ]
    max_hashes = arrays.reduce_segments(
        np.maximum, trigram_hashes, arrays.lengths_to_offsets(trigram_counts), np.uint64
    )
    family_ids = np.where(
        trigram_counts > 0,
        max_hashes,
        arrays.reduce_segments(np.add, words.hashes, words.offsets, np.uint64),
    )
    return [
        batch["doc_id"],
        batch["label"],
        family_ids.view(np.int64),
        deobfuscated.to_strings(),
    ]


def _extract_terms(words: pa.Array) -> pa.Array:
    """Return the words followed by their stems of each length. Words shorter than a stem length are used unchanged."""
    lengths = pc.utf8_length(words)
    terms = [words]
    for stem_length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, stem_length), "*", ""
        )
        terms.append(pc.if_else(pc.less(lengths, stem_length), words, stems))
    return pa.concat_arrays(terms)


def _fit_lexicon(examples_df: DataFrame, max_terms: int) -> Lexicon:
    """Weight each term by how far the Wilson lower bound on its precision exceeds :data:`MIN_PRECISION`."""
    count_columns = [
        f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(NUM_FOLDS)
    ]
    schema = ", ".join(["term string", *(f"{name} int" for name in count_columns)])
    by_term = map_chunks(
        examples_df, _count_terms_by_fold, schema, _COUNT_BYTES
    ).groupBy("term")
    counts_df = by_term.agg(*(F.sum(name).alias(name) for name in count_columns))
    smoothed_precision = sum(map(col, count_columns[NUM_FOLDS:])) / (
        sum(map(col, count_columns)) + _CONFIDENCE**2
    )
    top_terms = (
        counts_df.where(smoothed_precision > 0.75 * MIN_PRECISION)
        .orderBy(smoothed_precision.desc(), "term")
        .limit(max_terms)
        .toArrow()
    )

    fold_counts = np.array(
        [top_terms[name].to_numpy() for name in count_columns]
    ).reshape(2, NUM_FOLDS, len(top_terms))
    n_clean, n_toxic = fold_counts.sum(axis=1, keepdims=True) - np.pad(
        fold_counts, [(0, 0), (0, 1), (0, 0)]
    )
    n_total = np.maximum(n_clean + n_toxic, 1)
    z = _CONFIDENCE
    lower_bounds = (
        n_toxic + z**2 / 2 - z * np.sqrt(n_toxic * n_clean / n_total + z**2 / 4)
    ) / (n_total + z**2)
    # Quantize to multiples of 1/1024 so floating-point sums are exact and scores do not depend on the rest of the batch.
    weights = (
        np.rint(
            np.maximum(lower_bounds - MIN_PRECISION, 0) / (1 - MIN_PRECISION) * 1024
        )
        / 1024
    )
    return Lexicon(top_terms["term"].cast(pa.string()).combine_chunks(), weights.T)


def _count_terms_by_fold(batch: pa.RecordBatch) -> Columns:
    """Return each term's document frequency per fold, first for clean examples and then for toxic ones."""
    words = Words.of(Texts.of(batch["text"]))
    encoded_words = words.strings().dictionary_encode()
    terms = _extract_terms(encoded_words.dictionary).dictionary_encode()
    term_ids_by_word = terms.indices.to_numpy().reshape(len(STEM_LENGTHS) + 1, -1)

    doc_term_pairs = np.sort(
        arrays.lengths_to_segment_ids(words.counts) << 32
        | term_ids_by_word[:, encoded_words.indices],
        axis=None,
    )
    doc_term_pairs = doc_term_pairs[arrays.run_offsets(doc_term_pairs)[:-1]]
    label_fold_ids = (batch["label"].to_numpy() * NUM_FOLDS + batch["fold"].to_numpy())[
        doc_term_pairs >> 32
    ]
    counts = np.bincount(
        (doc_term_pairs & 0xFFFFFFFF) * 2 * NUM_FOLDS + label_fold_ids,
        minlength=2 * NUM_FOLDS * len(terms.dictionary),
    )
    return [
        terms.dictionary,
        *counts.reshape(-1, 2 * NUM_FOLDS).T.astype(np.int32, order="C"),
    ]


def _extract_calibration_features(lexicon: Lexicon, batch: pa.RecordBatch) -> Columns:
    features = lexicon.evidence(
        Words.of(Texts.of(batch["text"])), batch["fold"].to_numpy()
    )
    return [
        batch["label"],
        arrays.to_list_array(
            features.ravel(), np.arange(len(features) + 1) * features.shape[1]
        ),
    ]


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit by Newton's method, L2-regularized towards a prior that flags two high-confidence terms per 100 words."""
    prior = np.array([-4.0, 4.0, 4.0])
    l2_penalty = 0.05
    coefficients = np.zeros(3)
    for _ in range(30):
        probabilities = _sigmoid(features @ coefficients)
        gradient = features.T @ (probabilities - labels) + l2_penalty * (
            coefficients - prior
        )
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + l2_penalty * np.eye(3)
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
