"""Tests that approximate results stay within their documented error bounds."""

import math
from collections import Counter

import numpy as np
import pytest

from clinicmart.plans.incremental.active_patients import (
    roll_up_active_patients,
    sketch_active_patients,
)
from clinicmart.plans.incremental.queries import approx_active_patients
from clinicmart.plans.marts.queries import approx_rfm_scores
from clinicmart.plans.profiling import queries as profiling
from clinicmart.plans.profiling.approximate import profile_numeric_columns
from clinicmart.sources.tables import read_table
from clinicmart.sqltext import load_sql
from tests.support import assert_same_rows, open_duckdb, collect_tuples


@pytest.fixture(params=["largest", "awkward"])
def folder(request, data_root, awkward_dir):
    """Return a dataset directory. Only the largest dataset has enough patients to exceed sketch capacity."""
    return str(data_root / "sf0.1") if request.param == "largest" else awkward_dir


def read_non_missing_values(data_dir, column):
    rows = (
        open_duckdb(data_dir)
        .sql(f"SELECT {column} FROM appointments WHERE {column} IS NOT NULL")
        .fetchall()
    )
    return [
        value
        for (value,) in rows
        if not (isinstance(value, float) and math.isnan(value))
    ]


def test_numeric_profile_is_within_error_bounds(spark, folder):
    profiles = profiling.approx_numeric_profile(spark, folder).collect()
    assert (
        tuple(profile.column_name for profile in profiles) == profiling.MEASURED_COLUMNS
    )
    for profile in profiles:
        exact_values = read_non_missing_values(folder, profile.column_name)
        values = np.array(exact_values, dtype=float)
        n = len(exact_values)
        assert (profile.n, profile.min_value, profile.max_value) == (
            n,
            values.min(),
            values.max(),
        )
        assert profile.approx_distinct == pytest.approx(
            len(set(exact_values)), rel=0.04
        )
        for quantile, estimate in {
            0.25: profile.p25,
            0.5: profile.p50,
            0.75: profile.p75,
            0.99: profile.p99,
        }.items():
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.001) * n + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * n - 1


def test_all_null_column_has_null_statistics(spark, awkward_dir):
    profile_df = profile_numeric_columns(
        read_table(spark, awkward_dir, "appointments"), ["known_allergy"]
    )
    assert collect_tuples(profile_df) == [("known_allergy", 0, *[None] * 6, 0)]


def test_frequent_values_match_exact_counts(spark, folder):
    expected = []
    for column in profiling.KEY_COLUMNS:
        counts = Counter(read_non_missing_values(folder, column))
        total = counts.total()
        expected += [
            (column, str(value), total, n)
            for value, n in counts.items()
            if n * 100 >= total
        ]
    assert_same_rows(
        collect_tuples(profiling.approx_frequent_values(spark, folder)), expected
    )


def test_active_patient_estimates_are_within_error_bounds(spark, folder):
    exact_result = open_duckdb(folder).sql(
        f"""SELECT coalesce(clinic_id, 'ALL'), coalesce(yearmonth, 'ALL'), count(*), count(DISTINCT patient_id)
            FROM ({load_sql("log_with_amounts")})
            WHERE came AND (patient_id || clinic_id || yearmonth) IS NOT NULL
            GROUP BY CUBE (clinic_id, yearmonth)"""
    )
    patient_counts = {row[:3]: row[3] for row in exact_result.fetchall()}
    rows = approx_active_patients(spark, folder).collect()
    assert sorted(row[1:4] for row in rows) == sorted(patient_counts)
    for row in rows:
        assert (
            row.grain
            == ["clinic_month", "clinic", "month", "total"][
                2 * (row.clinic_id == "ALL") + (row.yearmonth == "ALL")
            ]
        )
        assert row.approx_patients == pytest.approx(patient_counts[row[1:4]], rel=0.04)


def test_duplicate_rows_do_not_change_estimates(spark, data_root):
    def collect_estimates(df):
        return collect_tuples(
            roll_up_active_patients(sketch_active_patients(df)).drop("attended_rows")
        )

    df = read_table(spark, str(data_root / "sf0.1"), "appointments")
    assert_same_rows(
        collect_estimates(df.unionByName(df).repartition(5)), collect_estimates(df)
    )


def test_rfm_scores_use_consistent_cutoffs_near_quartiles(spark, folder):
    rows = approx_rfm_scores(spark, folder).collect()
    assert_same_rows(
        [row[:4] for row in rows],
        [
            row[:4]
            for row in open_duckdb(folder).sql(load_sql("rfm_segments")).fetchall()
        ],
    )
    assert all((row.ltv_tier is None) == (row.recency_days is None) for row in rows)
    recency_pairs = [
        (row.recency_days, 5 - row.r_score)
        for row in rows
        if row.recency_days is not None
    ]
    for pairs in (
        recency_pairs,
        [(row.frequency, row.f_score) for row in rows],
        [(row.monetary, row.m_score) for row in rows],
    ):
        values, quartiles = np.array(pairs).T
        for quartile in (1, 2, 3):
            cutoff = values[quartiles <= quartile].max()
            assert ((values > cutoff) == (quartiles > quartile)).all()
            assert (values < cutoff).sum() <= (quartile / 4 + 0.005) * len(values) + 1
            assert (values <= cutoff).sum() >= (quartile / 4 - 0.005) * len(values) - 1
