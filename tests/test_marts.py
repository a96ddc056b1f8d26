"""Tests for the marts, using hand-calculated results, and for the jobs that write them."""

import shutil
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from clinicmart.operators.columns import MissingColumnWarning
from clinicmart.plans.enrichment.catalogs import build_preset_catalogs
from clinicmart.plans.marts import from_raw_log, queries
from clinicmart.plans.marts.cohorts import build_cohort_retention
from clinicmart.plans.marts.dimensions import build_dim_clinics, build_dim_patients
from clinicmart.plans.marts.fact import build_fact_appointments
from clinicmart.plans.marts.rfm import segment_patients
from clinicmart.plans.marts.star_schema import run_mart_build
from clinicmart.runtime.files import MissingInputError
from clinicmart.sources.outputs import write_tables
from clinicmart.sources.tables import read_table
from clinicmart.sqltext import load_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    counted_work,
    get_executed_plan,
    make_table,
    open_duckdb,
    store_tables,
    collect_tuples,
)


@pytest.fixture
def log(spark):
    rows = [
        (1, "2024-01-10", "No", 100.0, True),
        (1, "2024-02-05", "No", 200.0, False),
        (2, "2024-01-15", "Yes", 0.0, True),
        (2, "2024-02-20", "No", 300.0, False),
        (3, "2024-03-10", "No", 50.0, True),
        (3, "2024-02-01", "No", 0.0, False),
        (4, "2024-04-02", "Yes", 0.0, True),
        (4, "2024-05-03", "No", 400.0, False),
        (5, "2024-05-03", None, None, True),
        (6, "2024-05-03", "Yes", 0.0, True),
    ]
    columns = (
        "patient_id",
        "appointment_day",
        "no_show",
        "revenue_usd",
        "is_first_visit",
    )
    return make_table(
        spark,
        "appointments",
        [
            dict(zip(columns, (key, datetime.fromisoformat(day), *rest)))
            for key, day, *rest in rows
        ],
    )


def test_rfm_scores_use_interpolated_quartiles(log):
    columns = "recency_days frequency monetary avg_spend_per_visit r_score f_score m_score ltv_tier".split()
    assert collect_tuples(
        build_dim_patients(log).orderBy("patient_id").select(*columns)
    ) == [
        (88, 2, 300.0, 150.0, 1, 4, 3, "Loyalist"),
        (73, 1, 300.0, 300.0, 1, 1, 4, "At-Risk"),
        (54, 2, 50.0, 50.0, 2, 4, 2, "Loyalist"),
        (0, 1, 400.0, 400.0, 4, 2, 4, "Champion"),
        (0, 1, 0.0, None, 4, 3, 1, "Loyalist"),
        (0, 0, 0.0, None, 3, 1, 1, "At-Risk"),
    ]


def test_single_patient_gets_midrange_rfm_scores(log):
    assert collect_tuples(segment_patients(log.where(col("patient_id") == 1))) == [
        (1, 0, 2, 300.0, 2, 3, 3, 8, "Loyalist")
    ]


def test_retention_allows_rates_over_100_negative_offsets_and_null_cohort_size(log):
    assert collect_tuples(build_cohort_retention(log)) == [
        ("2024-01", "2024-01", 0, 1, 1, 100.0),
        ("2024-01", "2024-02", 1, 1, 2, 200.0),
        ("2024-03", "2024-02", -1, 1, 1, 100.0),
        ("2024-03", "2024-03", 0, 1, 1, 100.0),
        ("2024-04", "2024-05", 1, None, 1, None),
        ("2024-05", "2024-05", 0, 1, 1, 100.0),
    ]


def test_funnel_is_sorted_by_month_clinic_and_channel(spark, tiny_dir):
    keys = [
        (row.yearmonth, row.clinic_id, row.acquisition_channel)
        for row in queries.monthly_funnel(spark, tiny_dir).collect()
    ]
    assert keys == sorted(keys)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_fact_table_avoids_shuffle(spark, tiny_dir):
    assert "Exchange hashpartitioning" not in get_executed_plan(
        queries.fact_appointments(spark, tiny_dir)
    )


def test_cohort_retention_uses_column_pruning_and_predicate_pushdown(spark, tiny_dir):
    plan = get_executed_plan(queries.cohort_retention(spark, tiny_dir))
    assert "PushedFilters: [IsNotNull(patient_id), IsNotNull(appointment_day)]" in plan
    assert (
        "struct<patient_id:bigint,appointment_day:timestamp_ntz,no_show:string,is_first_visit:boolean>"
        in plan
    )


def test_fact_table_preserves_extra_columns_and_tolerates_missing_rent(spark, log):
    clinics_df = build_preset_catalogs(spark).clinics
    with pytest.warns(MissingColumnWarning, match="monthly_rent_usd"):
        fact_df = build_fact_appointments(
            log.withColumn("room", lit("A")), clinics_df.drop("monthly_rent_usd")
        )
    assert set(collect_tuples(fact_df.select("room", "monthly_rent_usd"))) == {
        ("A", None)
    }

    with_rent_df = log.withColumns(
        {"clinic_id": lit("C05"), "monthly_rent_usd": lit(1)}
    )
    fact_df = build_fact_appointments(with_rent_df, clinics_df)
    assert set(
        collect_tuples(fact_df.select("monthly_rent_usd", "monthly_rent_usd_clinic"))
    ) == {(1, 9500)}


def test_dim_clinics_is_sorted_and_fills_missing_optional_columns_with_nulls(spark):
    with pytest.warns(MissingColumnWarning) as warnings:
        clinics = build_dim_clinics(
            build_preset_catalogs(spark).clinics.select("clinic_id", "tier")
        ).collect()
    assert sum(warning.category is MissingColumnWarning for warning in warnings) == 3
    assert [row.clinic_id for row in clinics] == [
        "C01",
        "C02",
        "C06",
        "C03",
        "C04",
        "C05",
    ]
    assert {
        (row.opened_date, row.years_open, row.capacity_chairs) for row in clinics
    } == {(None, None, None)}


def test_years_open_uses_current_date_by_default(spark):
    clinic = build_dim_clinics(build_preset_catalogs(spark).clinics).first()
    assert clinic.years_open == pytest.approx(
        (date.today() - clinic.opened_date).days / 365, abs=0.06
    )


def test_marts_from_csv_match_marts_from_parquet(spark, awkward_dir, tmp_path):
    write_tables(
        {
            name: read_table(spark, awkward_dir, name)
            for name in ("appointments", "clinics", "treatments")
        },
        str(tmp_path),
    )
    result = run_mart_build(
        spark, str(tmp_path), str(tmp_path / "marts"), as_of=date(2025, 1, 1)
    )
    assert result.tables.pop("dim_treatments").count() == 7
    assert_matches_sql(
        result.reports.pop("manifest"), load_sql("build_star_schema"), awkward_dir
    )
    for name, df in (result.tables | result.reports).items():
        assert_matches_sql(df, load_sql(name.removeprefix("agg_")), awkward_dir)


def test_reports_do_not_rescan_appointments(spark, tmp_path):
    base_row = {
        "appointment_day": datetime(2024, 1, 1),
        "clinic_id": "C1",
        "revenue_usd": 10.0,
    }
    rows = [{"row_ord": i, "patient_id": i % 10, **base_row} for i in range(5000)]
    input_dir = store_tables(
        tmp_path, {"appointments": rows, "clinics": [], "treatments": []}
    )
    with counted_work(spark, tmp_path / "work") as metrics:
        reports = run_mart_build(spark, input_dir, str(tmp_path / "marts")).reports

    # Five scans: four to build tables from the appointments, and one to count the written fact table.
    assert 5000 < metrics["rows_read"] < 5 * 5000 + 100
    assert collect_tuples(reports["revenue_leaderboard"]) == [("C1", 50000.0, 1)]


@pytest.mark.parametrize("copies", [0, 2])
def test_reports_include_rows_excluded_from_funnel(spark, tmp_path, copies):
    funnel_keys = {
        "appointment_day": datetime(2024, 1, 1),
        "clinic_id": "C1",
        "clinic_tier": "",
        "acquisition_channel": "Web",
    }
    base_row = {
        "appointment_id": 1,
        "no_show": "No",
        "revenue_usd": 10.01,
        "is_first_visit": True,
        **funnel_keys,
    }
    edge_cases = [{name: None} for name in ("patient_id", *base_row)]
    edge_cases += [
        {"no_show": "Yes"},
        {"revenue_usd": -3.5},
        {"clinic_id": "C2", "revenue_usd": float("nan")},
    ]
    rows = [
        {"row_ord": i, "patient_id": i, **base_row, **overrides}
        for i, overrides in enumerate(edge_cases)
    ]
    input_dir = store_tables(
        tmp_path, {"appointments": rows * copies, "clinics": [], "treatments": []}
    )

    result = run_mart_build(spark, input_dir, str(tmp_path / "marts"))
    assert_matches_sql(
        result.tables["agg_monthly_funnel"], load_sql("monthly_funnel"), input_dir
    )
    assert_matches_sql(
        result.reports.pop("manifest"), load_sql("build_star_schema"), input_dir
    )
    for name, report_df in result.reports.items():
        assert_matches_sql(report_df, load_sql(name), input_dir)


def test_parquet_fact_table_is_partitioned_by_month(spark, tiny_dir, tmp_path):
    fact_df = run_mart_build(
        spark, tiny_dir, str(tmp_path), file_format="parquet"
    ).tables["fact_appointments"]
    assert (tmp_path / "fact_appointments.parquet" / "appt_yearmonth=2023-04").is_dir()
    assert_matches_sql(fact_df, load_sql("fact_appointments"), tiny_dir)


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_build_writes_nothing_on_missing_inputs_or_invalid_timestamps(
    spark, log, tmp_path, file_format
):
    catalogs = build_preset_catalogs(spark)
    output_dir = tmp_path / "marts"
    write_tables({"clinics": catalogs.clinics}, str(tmp_path))
    with pytest.raises(MissingInputError, match="appointments, treatments"):
        run_mart_build(spark, str(tmp_path), str(output_dir))

    invalid_df = log.withColumn("scheduled_day", lit("soon"))
    write_tables(
        {"treatments": catalogs.treatments, "appointments": invalid_df},
        str(tmp_path),
        file_format,
    )
    with pytest.raises(Exception, match="Unreadable time in scheduled_day: soon"):
        run_mart_build(spark, str(tmp_path), str(output_dir))
    assert not output_dir.exists()


def test_pipeline_resumes_after_last_completed_stage(
    spark, tiny_dir, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    def run_pipeline(seed=42):
        return from_raw_log.run_raw_log_to_marts(spark, tiny_dir, str(tmp_path), seed)

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(from_raw_log, "write_marts", raise_interrupted)
        run_pipeline()
    monkeypatch.setattr(from_raw_log, "profile_reports", raise_interrupted)
    monkeypatch.setattr(from_raw_log, "enrich_log", raise_interrupted)
    funnel_df = run_pipeline()

    reference_dir = tmp_path / "checked"
    shutil.copytree(
        tmp_path / "appointments_enriched.parquet",
        reference_dir / "appointments_raw.parquet",
    )
    enriched = open_duckdb(reference_dir).sql(load_sql("raw_log_with_times"))
    has_invalid_time = "(scheduled_day <> '' AND scheduled_at IS NULL OR appointment_day <> '' AND appointment_at IS NULL)"
    funnel_filter = f"{has_invalid_time} IS NOT TRUE AND appointment_at IS NOT NULL AND clinic_tier IS NOT NULL"
    expected = enriched.filter(funnel_filter).aggregate(
        "strftime(appointment_at, '%Y-%m'), clinic_id, count(appointment_id), count(*) FILTER (is_first_visit), "
        "count(*) FILTER (no_show IS DISTINCT FROM 'Yes'), count(*) FILTER (no_show = 'Yes'), sum(revenue_usd)"
    )
    assert_same_rows(collect_tuples(funnel_df), expected.fetchall())
    assert (
        read_table(spark, str(tmp_path), "quarantine").count()
        == len(enriched.filter(has_invalid_time))
        > 0
    )
    assert (tmp_path / "reports" / "columns.csv").exists()

    with pytest.raises(InterruptedError):
        run_pipeline(seed=43)
