"""Tests for the quality classifier's components and its accuracy on held-out documents."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from clinicmart.llm import queries
from clinicmart.llm.quality import (
    STATISTICS,
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_curve,
    with_quality_score,
    with_text_statistics,
)
from clinicmart.runtime.literals import create_literal_table
from tests.llm.support import documents, random_prose
from tests.support import read_stored_rows


def test_computes_statistics_for_short_text(spark):
    row = with_text_statistics(documents(spark, ["Go go GO\n12 times!"])).first()
    actual = dict(zip(STATISTICS, row.statistics, strict=True))
    expected = {
        "upper_share": 3 / 18,
        "digit_share": 2 / 18,
        "exclamation_share": 1 / 18,
        "log_words": np.log(6),
        "short_word_share": 4 / 5,
        "distinct_word_share": 4 / 6,
        "top_word_share": 2 / 5,
        "echoed_word_share": 2 / 5,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(30, 4))
    features = FourierFeatures.draw(np.zeros(4), np.full(4, 2.0), 20_000, seed=1)(
        points
    )[:, :-1]
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert np.abs(features @ features.T - np.exp(-squared_distances / 8)).max() < 0.04


def test_isotonic_calibration_pools_decreasing_rates():
    counts = np.array([2.0, 0, 1, 3, 2])
    knots, rates = fit_isotonic_curve(
        counts, counts * [0.1, 0.2, 0.3, 0.4, 0.5], np.array([0.0, 0, 1, 1, 2])
    )
    assert knots == pytest.approx([0.1, 0.3, 0.4, 0.5]) and rates.tolist() == [
        0,
        0.5,
        0.5,
        1,
    ]


def test_fit_matches_ridge_solution_and_learns_nonlinear_boundary(spark):
    points = np.zeros((1200, len(STATISTICS)))
    points[:, :2] = np.random.default_rng(0).normal(size=(1200, 2))
    labels = (np.hypot(points[:, 0], points[:, 1]) < 1.1).astype(int)
    rows = [
        *zip(points[:1000].tolist(), labels[:1000].tolist()),
        (points[0].tolist(), None),
        (points[1].tolist(), 7),
    ]
    model = fit_quality_model(
        create_literal_table(spark, rows, "statistics array<double>, label int"),
        features=64,
        bandwidth=1,
    )

    features = model.features(points[:1000])
    assert model.weights == pytest.approx(
        np.linalg.solve(
            features.T @ features + 0.1 * np.eye(65), features.T @ labels[:1000]
        )
    )
    assert ((model.predict(points[1000:]) >= 0.5) == labels[1000:]).mean() > 0.95


def test_scores_all_edge_case_rows(spark):
    rng = Random(0)
    texts = [
        random_prose(rng, 80) if i % 2 else "buy buy now!!! " * (20 + i)
        for i in range(30)
    ]
    model = fit_quality_model(
        with_text_statistics(documents(spark, texts)), col("doc_id") % 2
    )
    edge_case_rows = [
        (1, None),
        (2, ""),
        (None, "?"),
        (3, random_prose(rng, 200_000)),
        (4, texts[1]),
        (4, texts[1]),
        (5, texts[0]),
    ]
    scored_df = with_quality_score(
        with_text_statistics(documents(spark, edge_case_rows, "score", "statistics")),
        model,
    )
    scores = [row.score for row in scored_df.drop("text").collect()]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == pytest.approx(
        scores[1]
    )
    assert scores[4:] == [1, 1, 0]


def test_score_defaults_to_one_half_without_training_data(spark):
    model = fit_quality_model(with_text_statistics(documents(spark, [])), "doc_id")
    assert (
        with_quality_score(with_text_statistics(documents(spark, ["text"])), model)
        .first()
        .score
        == 0.5
    )
    assert (
        with_quality_score(with_text_statistics(documents(spark, [])), model).collect()
        == []
    )


def test_held_out_accuracy(spark, data_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_stored_rows(data_dir, "labels")
    }
    scored_rows = queries.quality_scores(spark, data_dir).collect()
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    assert (
        len(scored_rows) == len(read_stored_rows(data_dir, "documents"))
        and np.mean(is_correct) > 0.97
    )
