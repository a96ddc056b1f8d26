"""A quality classifier: kernel ridge regression on document statistics, calibrated to probabilities.

The Gaussian kernel is approximated as in Rahimi and Recht, "Random features for large-scale kernel
machines" (2007). This makes the model linear, so training reduces to summing two matrices over all labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from clinicmart.llm import arrays
from clinicmart.llm.tasks import (
    Batches,
    prepare_session,
    store,
    sum_arrays,
    make_text_udf,
)
from clinicmart.llm.texts import Texts, Words, translate

CHARACTER_KINDS = (
    "lower",
    "upper",
    "digit",
    "space",
    "line_break",
    "stop",
    "exclamation",
    "pause",
    "symbol",
)
STATISTICS = (
    *(f"{kind}_share" for kind in CHARACTER_KINDS),
    "log_words",
    "log_words_per_line",
    "log_word_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "echoed_word_share",
    "distinct_trigram_share",
)
CALIBRATION_BINS = 1000

_FEATURE_BATCH_SIZE = 4096
# Ridge scores can fall slightly outside [0, 1], so the calibration bins cover a wider range.
_LOWEST_SCORE, _HIGHEST_SCORE = -0.5, 1.5


def _classify_byte(byte: int) -> str:
    character = chr(byte)
    if byte >= 0x80 or character.islower():
        return "lower"
    kind_by_chars = {
        "\n": "line_break",
        " \t\r": "space",
        ".?": "stop",
        "!": "exclamation",
        ",;:'\"()-": "pause",
    }
    fallback_kind = next(
        (kind for chars, kind in kind_by_chars.items() if character in chars), "symbol"
    )
    return (
        "upper"
        if character.isupper()
        else "digit" if character.isdigit() else fallback_kind
    )


_BYTE_TO_KIND = bytes(
    CHARACTER_KINDS.index(_classify_byte(byte)) for byte in range(256)
)


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features of standardized statistics, whose dot products approximate a Gaussian kernel."""

    center: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, center: np.ndarray, length_scales: np.ndarray, num_features: int, seed: int
    ) -> FourierFeatures:
        """Sample a feature map for the kernel ``exp(-sum((difference / length_scales) ** 2) / 2)``."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(center), num_features)) / length_scales[:, None]
        )
        return cls(center, frequencies, rng.uniform(0, 2 * np.pi, num_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Map each row of statistics to features, appending a column of ones for the intercept."""
        cosines = np.cos(
            (statistics - self.center) @ self.frequencies + self.phases
        ) * np.sqrt(2 / len(self.phases))
        return np.column_stack([cosines, np.ones(len(cosines))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression ``weights`` and the isotonic calibration curve that maps raw scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def predict(self, statistics: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of statistics."""
        return np.interp(
            self.features(statistics) @ self.weights, self.knots, self.probabilities
        )


def with_text_statistics(
    df: DataFrame, text_column: str = "text", name: str = "statistics"
) -> DataFrame:
    """Add or replace the column ``name`` with the full text's :data:`STATISTICS`. Null text is treated as empty."""
    statistics_udf = make_text_udf(
        df.sparkSession, _compute_text_statistics, "array<double>"
    )
    return df.withColumn(name, statistics_udf(df[text_column].cast("string")))


def fit_quality_model(
    examples_df: DataFrame,
    label: Column | str = "label",
    features: int = 256,
    bandwidth: float = 5.0,
    ridge_penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all rows from :func:`with_text_statistics` whose ``label`` is 0 or 1, including duplicates.

    ``bandwidth`` is the kernel width in standard deviations. Calibration uses only leave-one-out scores
    to avoid label leakage. With no training examples, every score is 0.5.
    """
    labelled_df = examples_df.select(
        "statistics", (col(label) if isinstance(label, str) else label).alias("label")
    )
    labelled_df = store(
        labelled_df.withColumn("label", col("label").cast("double")).where(
            "label IN (0, 1)"
        )
    )

    moments = sum_arrays(labelled_df, _compute_moments, (3, len(STATISTICS)))
    _, means, mean_squares = moments / max(moments[0, 0], 1)
    std_devs = np.sqrt(np.maximum(mean_squares - means**2, 0))
    feature_map = FourierFeatures.draw(
        means, bandwidth * np.maximum(std_devs, 0.05), features, seed
    )

    equations = sum_arrays(
        labelled_df,
        partial(_normal_equations, feature_map),
        (features + 1, features + 2),
    )
    # Invert by eigendecomposition: OpenBLAS's threaded LU can hang in a process that has forked, as PySpark's has.
    gram_inverse = np.linalg.pinv(
        equations[:, :-1] + ridge_penalty * np.eye(features + 1), hermitian=True
    )
    weights = gram_inverse @ equations[:, -1]
    bins = sum_arrays(
        labelled_df,
        partial(_bin_leave_one_out_scores, feature_map, weights, gram_inverse),
        (3, CALIBRATION_BINS),
    )
    return QualityModel(feature_map, weights, *fit_isotonic_curve(*bins))


def with_quality_score(
    df: DataFrame, model: QualityModel, name: str = "score"
) -> DataFrame:
    """Add or replace the column ``name`` with a score in [0, 1] for every row from :func:`with_text_statistics`."""
    prepare_session(df.sparkSession)

    def score(statistics: pa.Array) -> pa.Array:
        chunks = np.array_split(
            _to_matrix(statistics), len(statistics) // _FEATURE_BATCH_SIZE + 1
        )
        return pa.array(np.concatenate([model.predict(chunk) for chunk in chunks]))

    return df.withColumn(name, arrow_udf(score, "double")(df["statistics"]))


def fit_isotonic_curve(
    counts: np.ndarray, score_sums: np.ndarray, positive_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each non-empty bin's mean score and positive rate, made non-decreasing by pooling adjacent violators."""
    non_empty = counts > 0
    if not non_empty.any():
        return np.zeros(1), np.full(1, 0.5)
    pools = []
    for count, positives in zip(
        counts[non_empty], positive_counts[non_empty], strict=True
    ):
        pool = np.array([positives, count, 1])
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    positives, totals, pool_sizes = np.transpose(pools)
    return score_sums[non_empty] / counts[non_empty], np.repeat(
        positives / totals, pool_sizes.astype(int)
    )


def _compute_text_statistics(column: pa.Array) -> pa.Array:
    texts = Texts.of(column)
    words = Words.of(texts)
    byte_kinds = translate(texts.data, _BYTE_TO_KIND)
    counts_by_kind = {
        kind: arrays.reduce_segments(
            np.add, (byte_kinds == index).view(np.uint8), texts.offsets, np.uint32
        )
        for index, kind in enumerate(CHARACTER_KINDS)
    }
    word_counts = words.counts
    text_indices = arrays.lengths_to_segment_ids(words.counts)
    word_frequencies, distinct_word_offsets = _count_hashes_per_text(
        words.hashes, text_indices, len(texts)
    )
    trigram_counts = np.maximum(word_counts - 2, 0)
    trigram_hashes = arrays.ngram_hashes(words.hashes, 3)[
        arrays.ranges(words.offsets[:-1], trigram_counts)
    ]
    _, distinct_trigram_offsets = _count_hashes_per_text(
        trigram_hashes, arrays.lengths_to_segment_ids(trigram_counts), len(texts)
    )
    is_adjacent_repeat = (words.hashes[1:] == words.hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )

    per_word = 1 / np.maximum(word_counts, 1)
    statistics = {
        **{
            f"{kind}_share": count / np.maximum(texts.lengths, 1)
            for kind, count in counts_by_kind.items()
        },
        "log_words": np.log1p(word_counts),
        "log_words_per_line": np.log1p(
            word_counts / (counts_by_kind["line_break"] + 1)
        ),
        "log_word_length": np.log1p(
            arrays.reduce_segments(np.add, words.lengths, words.offsets) * per_word
        ),
        "short_word_share": arrays.reduce_segments(
            np.add, words.lengths <= 3, words.offsets
        )
        * per_word,
        "distinct_word_share": (np.diff(distinct_word_offsets) + 1) / (word_counts + 1),
        "top_word_share": arrays.reduce_segments(
            np.maximum, word_frequencies - 1, distinct_word_offsets
        )
        * per_word,
        "echoed_word_share": np.bincount(
            text_indices[1:][is_adjacent_repeat], minlength=len(texts)
        )
        * per_word,
        "distinct_trigram_share": (np.diff(distinct_trigram_offsets) + 1)
        / (trigram_counts + 1),
    }
    matrix = np.column_stack([statistics[name] for name in STATISTICS])
    return arrays.to_list_array(
        matrix.ravel(), np.arange(len(texts) + 1) * len(STATISTICS)
    )


def _count_hashes_per_text(
    hashes: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count of each distinct hash per text, and each text's offset into those counts."""
    index_bits = np.uint64(num_texts.bit_length())
    keys = np.sort(
        text_indices.view(np.uint64) << (np.uint64(64) - index_bits)
        | hashes >> index_bits
    )
    run_offsets = arrays.run_offsets(keys)
    return np.diff(run_offsets), np.searchsorted(
        text_indices[run_offsets[:-1]], np.arange(num_texts + 1)
    )


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _iter_training_batches(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _FEATURE_BATCH_SIZE):
            chunk = batch[start : start + _FEATURE_BATCH_SIZE]
            yield _to_matrix(chunk["statistics"]), chunk["label"].to_numpy()


def _compute_moments(batches: Batches) -> Iterator[np.ndarray]:
    for statistics, _ in _iter_training_batches(batches):
        yield np.stack([(statistics**power).sum(axis=0) for power in range(3)])


def _normal_equations(
    feature_map: FourierFeatures, batches: Batches
) -> Iterator[np.ndarray]:
    for statistics, labels in _iter_training_batches(batches):
        features = feature_map(statistics)
        yield features.T @ np.column_stack([features, labels])


def _bin_leave_one_out_scores(
    feature_map: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
    batches: Batches,
) -> Iterator[np.ndarray]:
    """Bin leave-one-out scores for calibration, deriving them from each row's leverage to avoid refitting."""
    for statistics, labels in _iter_training_batches(batches):
        features = feature_map(statistics)
        leverage = np.einsum("ij,ij->i", features @ gram_inverse, features)
        scores = np.clip(
            (features @ weights - leverage * labels) / (1 - leverage),
            _LOWEST_SCORE,
            _HIGHEST_SCORE,
        )
        bins = (
            (scores - _LOWEST_SCORE)
            / (_HIGHEST_SCORE - _LOWEST_SCORE)
            * (CALIBRATION_BINS - 1)
        ).astype(int)
        yield np.stack(
            [
                np.bincount(bins, values, CALIBRATION_BINS)
                for values in (None, scores, labels)
            ]
        )
