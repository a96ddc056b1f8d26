"""Check registry queries that are hard to express in SQL against brute-force implementations."""

import math
from itertools import combinations, pairwise

import numpy as np
import pytest

from clinicmart.operators.columns import MissingColumnWarning
from clinicmart.plans.patients.queries import long_run_treatment_mix
from clinicmart.plans.registry import queries
from clinicmart.plans.registry.sampling import flag_stratified_sample
from clinicmart.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    edit_distance,
    group_rows,
    read_stored_rows,
    collect_tuples,
)


def test_registry_queries_read_plain_csv_files(spark, tmp_path):
    # Synthetic test records.
    files = {
        "patients": "patient_id\nP1\nP2\n",
        "visits": "visit_id,treatment_id,revenue_usd,is_first_visit\nV1,T2,10.5,True\n",
        "treatments": "treatment_id,category\nT2,face\nT1,face\n",
        "marketing_funnel": "month,leads,consultations,new_patients\n2022-01,8,2,1\n",
    }
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_text(text)
    assert collect_tuples(queries.visit_kpis(spark, str(tmp_path))) == [
        (2, 1, 0.5, 10.5, 1, 0.25, 0.5)
    ]
    with pytest.warns(MissingColumnWarning, match="catalog_pos"):
        assert collect_tuples(queries.category_members(spark, str(tmp_path))) == [
            ("face", ["T1", "T2"], [0, 1])
        ]


def test_fuzzy_matching_agrees_with_brute_force(spark, any_dir):
    def full_name(row):
        names = [
            (row[column] or "").strip(" ").lower()
            for column in ("first_name", "last_name")
        ]
        return " ".join(names) if all(names) else None

    candidates = [
        row
        for row in read_stored_rows(any_dir, "patients")
        if None not in (row["age"], row["clinic_id"], full_name(row))
    ]
    expected = []
    for block in group_rows(
        candidates, lambda row: (row["clinic_id"], row["age"])
    ).values():
        for (left_id, left_name), (right_id, right_name) in combinations(
            sorted((row["patient_id"], full_name(row)) for row in block), 2
        ):
            if (distance := edit_distance(left_name, right_name)) <= 1:
                expected.append((left_id, right_id, distance))
    assert_same_rows(
        collect_tuples(queries.fuzzy_patient_matches(spark, any_dir)), expected
    )


def test_sample_selects_ten_percent_of_each_stratum_without_bias(spark, any_dir):
    rows = queries.stratified_patient_sample(spark, any_dir).collect()
    patients = {row["patient_id"]: row for row in read_stored_rows(any_dir, "patients")}
    assert sorted(row.patient_id for row in rows) == sorted(patients)
    for stratum in group_rows(
        rows, lambda row: (row.clinic_id, row.acquisition_channel)
    ).values():
        assert {row.stratum_size for row in stratum} == {len(stratum)}
        assert sum(row.in_sample for row in stratum) == math.ceil(len(stratum) / 10)

    median_id = sorted(patients)[len(patients) // 2]
    for group in group_rows(
        rows,
        lambda row: (patients[row.patient_id]["gender"], row.patient_id < median_id),
    ).values():
        expected = sum(
            math.ceil(row.stratum_size / 10) / row.stratum_size for row in group
        )
        assert (
            abs(sum(row.in_sample for row in group) - expected)
            <= 5 * math.sqrt(expected) + 3
        )


def test_sample_depends_on_seed_but_not_row_order(spark, data_dir):
    patients = read_table(spark, data_dir, "patients")
    sample = set(collect_tuples(flag_stratified_sample(patients)))
    assert (
        set(collect_tuples(flag_stratified_sample(patients.repartition(7)))) == sample
    )
    assert set(collect_tuples(flag_stratified_sample(patients, seed=1))) != sample


def test_long_run_treatment_mix_matches_stationary_distribution(spark, any_dir):
    ids = [row["treatment_id"] for row in read_stored_rows(any_dir, "treatments")]
    columns = ("clinic_id", "patient_id", "visit_date", "visit_id", "treatment_id")
    visits = {
        tuple(row[name] for name in columns)
        for row in read_stored_rows(any_dir, "visits")
    }
    transitions_by_clinic = {}
    for earlier, later in pairwise(
        sorted(visit for visit in visits if None not in visit and visit[-1] in ids)
    ):
        if earlier[:2] == later[:2]:
            transition_counts = transitions_by_clinic.setdefault(
                earlier[0], np.zeros((len(ids), len(ids)))
            )
            transition_counts[ids.index(earlier[-1]), ids.index(later[-1])] += 1

    expected = []
    for clinic_id, transition_counts in transitions_by_clinic.items():
        totals = transition_counts.sum(axis=1)
        shares = np.linalg.matrix_power(
            (transition_counts + 1 / len(ids)) / (totals[:, None] + 1), 2**14
        )[0]
        expected += [
            (clinic_id, key, int(total), float(share))
            for key, total, share in zip(ids, totals, shares)
        ]
    assert_same_rows(collect_tuples(long_run_treatment_mix(spark, any_dir)), expected)
