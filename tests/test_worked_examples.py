"""Boundary-case query tests with hand-calculated expected results. All patient data is synthetic."""

from datetime import date, datetime, timedelta
from itertools import accumulate
from math import nan

import pytest

from clinicmart.catalog import discover_queries
from clinicmart.plans.models.returns import _build_features
from clinicmart.plans.registry import erasure
from clinicmart.runtime.literals import create_literal_table
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    store_tables,
    collect_tuples,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **tables):
        tables_with_ids = {
            table_name: [
                {
                    "row_ord": index,
                    "appointment_id": index,
                    "visit_id": f"v{index}",
                    **row,
                }
                for index, row in enumerate(rows)
            ]
            for table_name, rows in tables.items()
        }
        return discover_queries()[name](spark, store_tables(tmp_path, tables_with_ids))

    return run_query


def table(columns, *rows, **defaults):
    return [
        {**defaults, **dict(zip(columns.split(), row, strict=True))} for row in rows
    ]


def test_long_schedule_expands_without_shuffle(run):
    start = date(2022, 1, 1)
    gaps = [3, -2, 0, 1] * 250
    plans = table("plan_id start_date gap_days", (1, start, [*gaps, 2**31 - 1, 1]))
    visits = run("expand_schedule", care_plans=plans).select("visit_no", "planned_date")
    expected = [start + timedelta(days) for days in accumulate(gaps, initial=0)]
    assert sorted(visits.collect()) == list(enumerate(expected, 1))
    assert "Exchange" not in get_executed_plan(visits)


def test_schedule_ends_at_horizon_or_null_gap(run):
    plans = table(
        "plan_id start_date gap_days",
        (1, date(2024, 11, 1), [30, 30, 14]),
        (2, date(2025, 3, 1), [-100]),
        (3, date(2024, 12, 30), [0, 2, -5]),
        (4, date(2024, 1, 1), [None, 1]),
        (5, date(2024, 1, 1), None),
        (6, None, [1]),
    )
    assert_same_rows(
        collect_tuples(
            run("expand_schedule", care_plans=plans).select(
                "plan_id", "visit_no", "planned_date", "is_first_visit"
            )
        ),
        [
            (1, 1, date(2024, 11, 1), True),
            (1, 2, date(2024, 12, 1), False),
            (1, 3, date(2024, 12, 31), False),
            (2, 1, date(2025, 3, 1), True),
            (2, 2, date(2024, 11, 21), False),
            (3, 1, date(2024, 12, 30), True),
            (3, 2, date(2024, 12, 30), False),
            (4, 1, date(2024, 1, 1), True),
            (5, 1, date(2024, 1, 1), True),
        ],
    )


def test_funnel_projection_truncates_each_stage_to_integer(run):
    campaigns = table(
        "campaign_id start_date end_date base_leads",
        (1, date(2024, 11, 30), None, 101),
        (2, date(2024, 1, 20), date(2024, 1, 5), -50),
        (3, date(2024, 2, 1), date(2024, 1, 31), 100),
    )
    channels = table(
        "channel lead_share consult_rate close_rate cost_per_lead",
        ("Search", 0.5, 0.5, 0.25, 1.5),
    )
    assert_same_rows(
        collect_tuples(
            run("project_funnel", campaigns=campaigns, channels=channels).drop(
                "channel", "clinic_id"
            )
        ),
        [
            (1, "2024-11", 60, 30, 7, 90.0),
            (1, "2024-12", 64, 32, 8, 96.0),
            (2, "2024-01", 0, 0, 0, 0.0),
        ],
    )


def test_adherence_counts_visits_within_seven_days_of_due_date(run):
    join_key = {"patient_id": "p", "treatment_id": "T1"}
    plans = table(
        "plan_id start_date gap_days",
        (1, date(2024, 3, 1), [14, 1, 30]),
        (2, date(2025, 1, 1), []),
        **join_key,
    )
    visits = table("visit_date", (date(2024, 3, 8),), (date(2024, 4, 23),), **join_key)
    assert collect_tuples(
        run("care_plan_adherence", care_plans=plans, visits=visits)
    ) == [(1, 4, 2, 0.5, date(2024, 3, 16))]


def test_back_to_back_appointments_do_not_overlap(run):
    start_times = [
        datetime(2024, 5, 1, *time)
        for time in ((9, 0), (9, 30), (9, 59), (10, 0), (0, 0), (23, 45))
    ]
    actual = run(
        "daily_chair_load",
        appointments=table(
            "appointment_day", *zip(start_times), clinic_id="C1", treatment_id="T1"
        ),
        treatments=[{"treatment_id": "T1", "duration_min": 30}],
        clinics=[{"clinic_id": "C1", "capacity_chairs": 2}],
    )
    assert collect_tuples(actual) == [
        ("C1", date(2024, 5, 1), 5, 150, 2, start_times[2], False)
    ]


def test_rolling_window_spans_28_days(run):
    rows = table(
        "appointment_day patient_id no_show revenue_usd",
        (datetime(2024, 1, 1, 23), 1, "No", 10.0),
        (datetime(2024, 1, 28), 1, None, nan),
        (datetime(2024, 1, 29), 2, "Yes", 0.5),
        clinic_id="C1",
    )
    assert_same_rows(
        collect_tuples(
            run("rolling_clinic_activity", appointments=rows).drop("clinic_id")
        ),
        [
            (date(2024, 1, 1), 1, 0.0, 10.0, 1),
            (date(2024, 1, 28), 2, 0.0, 10.0, 1),
            (date(2024, 1, 29), 2, 0.5, 0.5, 1),
        ],
    )


def test_channel_revenue_uses_three_attribution_models(run):
    touchpoints = table(
        "acquisition_channel revenue_usd",
        ("A", 10.0),
        (None, 99.0),
        ("B", 20.0),
        ("A", -3.0),
        patient_id=1,
    )
    assert_same_rows(
        collect_tuples(run("channel_attribution", appointments=touchpoints)),
        [("A", 2, 27.0, 7.0, 18.0), ("B", 1, 0.0, 20.0, 9.0)],
    )


def test_price_at_threshold_is_not_an_outlier(run):
    visits = table(
        "revenue_usd",
        *zip([74.99, 75.0, 99.0, 101.0, 130.0, 130.01, 0.0, nan]),
        clinic_id="C1",
        treatment_id="T1",
    )
    assert_same_rows(
        collect_tuples(
            run(
                "price_outliers", visits=[*visits, visits[0] | {"visit_id": "v0"}]
            ).drop("clinic_id", "treatment_id")
        ),
        [("v0", 74.99, 100.0, 6, "low"), ("v5", 130.01, 100.0, 6, "high")],
    )


def test_censored_patient_is_at_risk_through_last_observed_day(run):
    days_ago = {"a": (50, 40), "b": (10, 10), "c": (9,), "d": (50, 30, 29)}
    visits = [
        (patient, date(2024, 12, 31) - timedelta(days))
        for patient, offsets in days_ago.items()
        for days in offsets
    ]
    patients = table("patient_id", *days_ago, acquisition_channel="Search")
    assert_same_rows(
        collect_tuples(
            run(
                "return_survival_curve",
                patients=patients,
                visits=table("patient_id visit_date", *visits),
            )
        ),
        [("Search", 10, 3, 1, 2 / 3), ("Search", 20, 1, 1, 0.0)],
    )


def test_reminder_effect_includes_every_clinic_and_reminder(run):
    rows = table(
        "clinic_id reminder_sent age no_show",
        ("C1", 0, 20, "Yes"),
        ("C1", 0, 20, "No"),
        ("C2", 1, 20, "No"),
        ("C2", 1, 70, "Yes"),
    )
    assert_same_rows(
        collect_tuples(run("reminder_effect", appointments=rows)),
        [("C1", 0, 0, None, None, 0.0), ("C2", 2, 1, 0.5, 0.75, 0.5)],
    )


def test_monday_snapshot_excludes_booking_made_at_midnight(run):
    rows = table(
        "scheduled_day appointment_day no_show",
        (datetime(2024, 1, 15), datetime(2024, 1, 28, 23), "Yes"),
        (datetime(2022, 1, 1), datetime(2023, 1, 23), "No"),
        clinic_id="C1",
        treatment_id="T1",
    )
    actual = run(
        "booking_pace",
        appointments=rows,
        treatments=[{"treatment_id": "T1", "base_price": 70}],
    )
    assert_same_rows(
        collect_tuples(actual.where("as_of_date >= '2024-01-01'").drop("clinic_id")),
        [
            *((date(2024, 1, day), 1, 0, 0, 0, 1, 0.0) for day in (1, 8, 15)),
            (date(2024, 1, 22), 1, 1, 70, 1, 1, 1.0),
        ],
    )


def test_load_monitor_detects_missing_load_and_new_category(run):
    rows = table(
        "loaded_on gender",
        (date(2024, 1, 1), "F"),
        (date(2024, 1, 1), None),
        (date(2024, 1, 15), "X"),
    )
    assert_same_rows(
        collect_tuples(
            run("monitor_nightly_loads", appointments=rows)
            .where("column_name = 'gender'")
            .drop("column_name")
        ),
        [
            (date(2024, 1, 1), 2, 0, None, 0.5, None, 1, None),
            (date(2024, 1, 8), 0, 2, 0.0, None, 0.5, 0, None),
            (date(2024, 1, 15), 1, 2, 2.0, 0.0, 0.5, 1, 1.0),
        ],
    )


def test_recall_list_includes_only_patients_not_seen_since_due_date(run):
    visits = table(
        "patient_id treatment_id visit_date",
        *(("a", "T1", date(2024, 11, day)) for day in (1, 11, 30)),
        ("b", "T1", date(2024, 12, 20)),
        ("c", "T1", date(2024, 12, 21)),
        ("d", "T1", date(2024, 1, 1)),
        ("d", "T2", date(2024, 1, 11)),
        ("unregistered", "T1", date(2024, 1, 1)),
    )
    actual = run(
        "patient_recall_list", visits=visits, patients=table("patient_id", *"abcd")
    )
    assert collect_tuples(
        actual.select("patient_id", "usual_gap_days", "days_overdue", "call_order")
    ) == [("b", 10, 1, 1), ("a", 10, 21, 2)]


def test_treatment_dimension_preserves_edge_case_strings(run):
    rows = [
        ("007", ' Peel, "deep"\né ', "Skin", 90, 30, 1),
        ("1.0", ' Peel, "deep"\né ', "", 0, 5, 2),
    ]
    treatments = table(
        "treatment_id treatment_name category base_price duration_min catalog_pos",
        *rows,
    )
    assert_same_rows(collect_tuples(run("dim_treatments", treatments=treatments)), rows)


def test_overdue_feature_uses_patient_visit_interval(spark):
    today = date(2024, 7, 1)
    last_day = date(2024, 6, 12)
    snapshot = (today, last_day - timedelta(940), last_day, None, 1000, 0, None)
    schema = "today date, first_day date, last_day date, first_visit_date date, past_visits int, recent_visits int"
    patient = create_literal_table(spark, [snapshot], f"{schema}, satisfaction double")
    # 19 days since the last visit with a typical interval of one day: ln(20) rounded to the nearest 0.25 is 3.
    assert patient.select(_build_features()["log_overdue"]).first()[0] == 3


def test_erasure_resumes_after_interruption_and_leaves_no_erased_ids(
    spark, tmp_path, monkeypatch
):
    def fail_on_visits_write(df, folder, name, *args):
        if name == "visits":
            raise InterruptedError
        return original_write_table(df, folder, name, *args)

    old_date = date(2022, 12, 31)
    cutoff = date(2023, 1, 1)
    original_write_table = erasure.write_table
    inputs = {
        "patients": table(
            "patient_id first_visit_date",
            ("lapsed", old_date),
            ("planned", old_date),
            ("undated", None),
        ),
        "visits": table(
            "visit_id patient_id visit_date revenue_usd",
            ("v1", "lapsed", None, 5.0),
            ("v2", "stranger", old_date, nan),
        ),
        "care_plans": table(
            "plan_id patient_id start_date",
            (1, "lapsed", old_date),
            (2, "planned", cutoff),
        ),
    }
    source = store_tables(tmp_path, inputs)
    target = tmp_path / "copies"
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(erasure, "write_table", fail_on_visits_write)
        erasure.run_erasure(spark, source, str(target), cutoff)
    for _ in range(2):
        assert_same_rows(
            collect_tuples(
                erasure.list_records(
                    erasure.run_erasure(spark, source, str(target), cutoff)
                )
            ),
            [
                ("patients", "planned", 1, "planned", None),
                ("patients", "undated", 1, "undated", None),
                ("visits", "v1", 1, None, 5.0),
                ("visits", "v2", 1, "stranger", None),
                ("care_plans", "2", 1, "planned", None),
            ],
        )
    assert not [
        path
        for path in target.rglob("*")
        if path.is_file() and b"lapsed" in path.read_bytes()
    ]
    with pytest.raises(FileExistsError):
        erasure.run_erasure(spark, source, str(target), date(2024, 1, 1))
