"""Tests for enrichment: deterministic columns match exactly, and sampled columns are within sampling error."""

import hashlib
import math
import re
import statistics
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from clinicmart.operators.columns import MissingColumnsError
from clinicmart.plans.enrichment import assignments, queries
from clinicmart.plans.enrichment.catalogs import build_preset_catalogs, read_catalogs
from clinicmart.plans.enrichment.enrich import (
    REQUIRED_COLUMNS,
    enrich_log,
    run_enrichment,
)
from clinicmart.plans.steps.queries import compose_email
from clinicmart.runtime.files import MissingInputError
from clinicmart.schemas import APPOINTMENTS_RAW, ENRICHED_COLUMNS
from clinicmart.sources.tables import read_table
from clinicmart.sqltext import load_sql
from tests.support import (
    assert_follows_weights,
    assert_same_rows,
    group_rows,
    make_table,
    open_duckdb,
    read_stored_rows,
    collect_tuples,
)


def load_weights(data_dir, kind, segment):
    rows = sorted(
        read_stored_rows(data_dir, "choice_weights"), key=lambda row: row["weight_id"]
    )
    return {
        row["item"]: row["weight"]
        for row in rows
        if (row["kind"], row["segment"]) == (kind, segment)
    }


def load_rows_by_id(data_dir, name):
    return {next(iter(row.values())): row for row in read_stored_rows(data_dir, name)}


def test_deterministic_columns_match_reference_implementation(spark, any_dir):
    enriched_df = queries.enrich_appointments(spark, any_dir)
    assert enriched_df.dtypes == list((APPOINTMENTS_RAW | ENRICHED_COLUMNS).items())
    raw, clinics, treatments = (
        load_rows_by_id(any_dir, name)
        for name in ("appointments_raw", "clinics", "treatments")
    )
    weights = load_weights(any_dir, "clinic", "all")
    cumulative_weights = dict(zip(weights, accumulate(weights.values())))
    lead_days = {
        row[0]: row[1]
        for row in open_duckdb(any_dir).sql(load_sql("booking_lead_days")).fetchall()
    }

    rows = sorted(enriched_df.collect())
    seen_patients = set()
    assert [row[: len(APPOINTMENTS_RAW)] for row in rows] == [
        tuple(raw[key].values()) for key in sorted(raw)
    ]
    for row in rows:
        key = "nan" if row.patient_id is None else str(row.patient_id)
        bucket = int.from_bytes(hashlib.md5(key.encode()).digest()) % 100_000
        assert row.clinic_id == next(
            item
            for item in cumulative_weights
            if cumulative_weights[item] * 100_000 >= bucket * sum(weights.values())
        )
        clinic = clinics.get(row.clinic_id, {})
        treatment = treatments.get(row.treatment_id, {})
        assert (row.clinic_name, row.clinic_tier) == (
            clinic.get("clinic_name"),
            clinic.get("tier"),
        )
        assert (row.treatment_name, row.treatment_category) == (
            treatment.get("treatment_name"),
            treatment.get("category"),
        )
        assert row.is_first_visit == (row.patient_id not in seen_patients)
        assert row.booking_lead_days == lead_days[row.row_ord]
        seen_patients.add(row.patient_id)
        if row.no_show == "Yes":
            assert (row.revenue_usd, row.satisfaction_score) == (0, None)
        elif treatment:
            price = treatment["base_price"] * (
                1.15 if row.clinic_tier == "premium" else 1
            )
            assert 0.75 * price - 0.0051 <= row.revenue_usd <= 1.30 * price + 0.0051
        else:
            assert row.revenue_usd is None


@pytest.mark.parametrize(
    ("query", "kind"),
    [(queries.assign_treatment, "treatment"), (queries.assign_channel, "channel")],
)
def test_sampling_follows_segment_weights(spark, any_dir, query, kind):
    rows = collect_tuples(query(spark, any_dir))
    assert sorted(row[0] for row in rows) == sorted(
        load_rows_by_id(any_dir, "appointments_raw")
    )
    for segment, segment_rows in group_rows(rows, lambda row: row[1]).items():
        assert_follows_weights(
            [row[2] for row in segment_rows], load_weights(any_dir, kind, segment)
        )


def test_satisfaction_is_independent_of_treatment_and_channel(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_df = queries.assign_satisfaction(spark, data_dir)
    assert scores_df.where(
        col("attended") == col("satisfaction_score").isNull()
    ).isEmpty()
    for query in (queries.assign_treatment, queries.assign_channel):
        rows = (
            scores_df.where("attended")
            .join(query(spark, data_dir), "row_ord")
            .collect()
        )
        for group in group_rows(rows, lambda row: row[-1]).values():
            assert_follows_weights(
                [row.satisfaction_score for row in group], {3: 0.10, 4: 0.45, 5: 0.45}
            )


def test_price_noise_is_normal_and_bounded(spark, any_dir):
    appointments = load_rows_by_id(any_dir, "appointments")
    treatments = load_rows_by_id(any_dir, "treatments")
    factors = []
    for row_ord, list_price, charged_price in queries.price_visits(
        spark, any_dir
    ).collect():
        row = appointments.pop(row_ord)
        base_price = treatments.get(row["treatment_id"], {}).get("base_price")
        assert list_price == (
            base_price and base_price * (1.15 if row["clinic_tier"] == "premium" else 1)
        )
        if row["no_show"] == "Yes":
            assert charged_price == 0
        elif list_price:
            assert charged_price == round(charged_price, 2)
            factors.append(charged_price / list_price)
        else:
            assert charged_price == list_price
    error_scale = 1 / math.sqrt(len(factors))
    assert not appointments
    assert 0.7499 < min(factors) < max(factors) < 1.3001
    assert statistics.mean(factors) == pytest.approx(1, abs=0.4 * error_scale)
    assert statistics.stdev(factors) == pytest.approx(0.08, abs=0.3 * error_scale)
    assert statistics.mean(
        0.92 <= factor <= 1.08 for factor in factors
    ) == pytest.approx(0.683, abs=2.5 * error_scale)


def test_pseudonyms_are_sampled_from_name_pools(spark, any_dir):
    genders = {}
    for _, row in sorted(load_rows_by_id(any_dir, "appointments_raw").items()):
        if row["patient_id"] is not None and genders.get(row["patient_id"]) is None:
            genders[row["patient_id"]] = row["gender"]
    rows = queries.pseudonymize_patients(spark, any_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(key, "F" if gender == "F" else "other") for key, gender in genders.items()],
    )

    for pool, pool_rows in group_rows(rows, lambda row: row.name_pool).items():
        assert_follows_weights(
            [row.first_name for row in pool_rows],
            load_weights(any_dir, "first_name", pool),
        )
    assert_follows_weights(
        [row.last_name for row in rows], load_weights(any_dir, "last_name", "all")
    )
    email_suffixes = [
        row.email.removeprefix(f"{row.first_name}.{row.last_name}".lower()).split("@")
        for row in rows
    ]
    assert all(10 <= int(number) <= 999 for number, _ in email_suffixes)
    assert_follows_weights(
        [domain for _, domain in email_suffixes], load_weights(any_dir, "domain", "all")
    )


def test_compose_email_requires_first_and_last_name(spark, awkward_dir):
    patients = load_rows_by_id(awkward_dir, "patients")
    for patient_id, email in compose_email(spark, awkward_dir).collect():
        names = [patients[patient_id][column] for column in ("first_name", "last_name")]
        assert (
            email is None
            if None in names
            else re.fullmatch(
                re.escape("".join(".".join(names).lower().split()))
                + r"\d{2,3}@example\.com",
                email,
            )
        )


def test_sampling_depends_on_seed_but_not_on_other_rows(spark, tiny_dir):
    def collect_sampled_values(raw_df, seed=42):
        columns = (
            "row_ord",
            "treatment_id",
            "revenue_usd",
            "acquisition_channel",
            "satisfaction_score",
            "last_name",
        )
        return set(
            enrich_log(raw_df, read_catalogs(spark, tiny_dir), seed)
            .select(*columns)
            .collect()
        )

    raw_df = read_table(spark, tiny_dir, "appointments_raw")
    baseline = collect_sampled_values(raw_df)
    assert (
        collect_sampled_values(raw_df.where(col("row_ord") % 3 == 0).repartition(5))
        < baseline
    )
    assert len(collect_sampled_values(raw_df, seed=43) & baseline) < 3


def test_full_enrichment_matches_individual_steps(spark, tiny_dir):
    raw_df = read_table(spark, tiny_dir, "appointments_raw")
    catalogs = read_catalogs(spark, tiny_dir)
    enriched = enrich_log(raw_df, catalogs).collect()
    treatments_df = assignments.with_treatment(raw_df, catalogs.choice_weights).select(
        "row_ord", "treatment_id"
    )
    emails_df = assignments.pseudonymize(raw_df, catalogs.choice_weights).select(
        "patient_id", "email"
    )
    assert {(row.row_ord, row.treatment_id) for row in enriched} == set(
        collect_tuples(treatments_df)
    )
    assert {
        (row.patient_id, row.email) for row in enriched if row.patient_id is not None
    } == set(collect_tuples(emails_df))


@pytest.mark.parametrize(
    ("ids_as_floats", "expected"), [(False, ["C06", "C01"]), (True, ["C01", "C06"])]
)
def test_preset_catalogs_assign_known_ids_to_expected_clinics(
    spark, ids_as_floats, expected
):
    raw_df = make_table(
        spark, "appointments_raw", [{"patient_id": 1}, {"patient_id": 12345678901234}]
    )
    enriched_df = enrich_log(
        raw_df.select(*REQUIRED_COLUMNS),
        build_preset_catalogs(spark),
        ids_as_floats=ids_as_floats,
    )
    assert [row.clinic_id for row in sorted(enriched_df.collect())] == expected


def test_job_trims_headers_and_preserves_extra_columns(spark, tmp_path):
    source = tmp_path / "log.csv"
    # These appointments are synthetic test data.
    source.write_text(
        " PatientId,Gender ,ScheduledDay,AppointmentDay,Age,Scholarship,No-show,base_price,a.b\n"
        "4,F,2024-01-10T09:00:00Z,2024-01-10T00:00:00Z,29,0,No,kept,too\n"
        "4,F,2024-01-01,unknown,29,0,Yes,,\n"
    )
    result = run_enrichment(spark, str(source), str(tmp_path / "out"))
    enriched_df = result.tables["appointments_enriched"].select(
        "base_price", "`a.b`", "clinic_id", "is_first_visit", "booking_lead_days"
    )
    assert_same_rows(
        collect_tuples(enriched_df),
        [("kept", "too", "C04", True, 1), (None, None, "C04", False, 0)],
    )
    assert_same_rows(
        collect_tuples(result.reports["manifest"]),
        [("raw", 2, 10), ("enriched", 2, 24)],
    )
    assert result.reports["enrichment_kpis"].first().show_up_rate == 0.5
    assert (result.tables["clinics"].count(), result.tables["treatments"].count()) == (
        6,
        10,
    )


def test_errors_identify_missing_input_and_columns(spark, tmp_path):
    with pytest.raises(MissingInputError, match="absent.csv"):
        run_enrichment(spark, str(tmp_path / "absent.csv"), str(tmp_path))
    with pytest.raises(MissingColumnsError, match="gender, age"):
        enrich_log(
            make_table(spark, "appointments_raw", []).drop("age", "gender"),
            build_preset_catalogs(spark),
        )
