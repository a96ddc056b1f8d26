"""End-to-end CLI tests, from the landing directory to the marts."""

import shutil

import pytest

from clinicmart.catalog import discover_queries
from clinicmart.cli import main
from clinicmart.sources.outputs import read_back
from clinicmart.sources.store import TableStore
from clinicmart.sqltext import load_sql
from clinicmart.streaming.sinks import read_appended
from tests.support import open_duckdb, read_stored_rows


def test_pipeline_runs_end_to_end(spark, tmp_path, capsys):
    (tmp_path / "landing").mkdir()
    # These appointments are synthetic test data.
    (tmp_path / "landing" / "export.csv").write_text(
        "PatientId,AppointmentID,Gender,ScheduledDay,AppointmentDay,Age,Scholarship,No-show,Till\n"
        "1,10,F,2024-01-02T09:00:00Z,2024-01-10T00:00:00Z,29,0,No,a\n"
        "1,11,F,2024-02-01T09:00:00Z,2024-02-05T00:00:00Z,29,0,No,b\n"
        "4,12,M,2024-01-08T09:00:00Z,2024-01-15T00:00:00Z,61,1,No,c\n"
    )
    for job, source, target in (
        ("ingest", "landing", "raw"),
        ("enrich", "raw/appointments_raw.csv", "rich"),
        ("marts", "rich", "marts"),
    ):
        options = ["--export-headers"] if job == "marts" else []
        assert (
            main([job, str(tmp_path / source), str(tmp_path / target), *options]) == 0
        )

    fact_df, cohorts_df = (
        read_back(spark, f"{tmp_path}/marts/{name}.csv")
        for name in ("fact_appointments", "agg_cohort_retention")
    )
    assert sorted((row.Till, row.clinic_id) for row in fact_df.collect()) == [
        ("a", "C06"),
        ("b", "C06"),
        ("c", "C04"),
    ]
    assert {"PatientId", "AppointmentDay", "no_show"} < set(fact_df.columns)
    assert sorted(float(row.retention_rate) for row in cohorts_df.collect()) == [
        50,
        100,
    ]
    assert "revenue_leaderboard" in capsys.readouterr().out

    assert main(["reconcile", str(tmp_path / "rich"), str(tmp_path / "marts")]) == 0
    assert main(["profile", str(tmp_path / "landing" / "export.csv")]) == 0
    assert "numeric_statistics" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "report"),
    [
        (["validate"], "broken_rules"),
        (["merge-load", "--load-id", "first"], "funnel_changes"),
    ],
)
def test_appointment_log_jobs_print_reports(
    spark, tiny_dir, tmp_path, capsys, arguments, report
):
    assert main([*arguments, f"{tiny_dir}/appointments.parquet", str(tmp_path)]) == 0
    assert report in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "output"),
    [
        (["recall", "--as-of", "2024-12-31"], "recall_list.csv"),
        (["erase", "--cutoff", "2023-01-01"], "visits.parquet"),
    ],
)
def test_registry_jobs_write_output_tables(
    spark, tiny_dir, tmp_path, arguments, output
):
    assert main([*arguments, tiny_dir, str(tmp_path)]) == 0
    assert read_back(spark, str(tmp_path / output)).count() > 0


def test_missing_input_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert main(["marts", str(tmp_path), str(tmp_path / "out")]) == 1
    assert "appointments, clinics, treatments" in capsys.readouterr().err


def test_lists_queries_and_writes_query_results(spark, tiny_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        discover_queries()
    )
    assert (
        main(
            [
                "query",
                "dim_clinics",
                tiny_dir,
                "--output",
                str(tmp_path),
                "--format",
                "parquet",
            ]
        )
        == 0
    )
    assert len(read_stored_rows(tmp_path, "dim_clinics")) == len(
        read_stored_rows(tiny_dir, "clinics")
    )


@pytest.mark.parametrize(
    ("name", "stored_table", "query"),
    [
        ("fact", None, "stream_fact_append"),
        ("unique-visits", None, "stream_drop_resends"),
        ("attendance", "daily_attendance", "stream_daily_attendance"),
        ("sessions", "booking_sessions", "stream_booking_sessions"),
        ("first-visits", "flagged_rows", "stream_first_visits"),
        ("cohorts", "cohort_cells", "stream_cohort_activity"),
        ("plan-matches", "plan_matches", "stream_plan_visit_matches"),
    ],
)
def test_stream_processes_all_available_input(
    spark, tiny_dir, tmp_path, name, stored_table, query
):
    for feed in ("appointments", "appointments_raw", "visits", "care_plans"):
        (tmp_path / feed).mkdir()
        shutil.copy(f"{tiny_dir}/{feed}.parquet", tmp_path / feed)
    shutil.copy(f"{tiny_dir}/clinics.parquet", tmp_path)
    output_dir = str(tmp_path / "out")

    assert (
        main(
            ["stream", name, str(tmp_path), output_dir, "--max-batch-bytes", "1000000"]
        )
        == 0
    )
    output_df = (
        TableStore(spark, output_dir).read(stored_table)
        if stored_table
        else read_appended(spark, output_dir)
    )
    assert output_df.count() == len(open_duckdb(tiny_dir).sql(load_sql(query)))
