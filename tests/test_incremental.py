"""Tests for incremental merges with late, replayed, out-of-order and corrective loads."""

from contextlib import suppress
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, isnan, lit, sha2

from clinicmart.operators import grouping
from clinicmart.plans.incremental import appointments, funnel, queries
from clinicmart.plans.incremental.loads import split_into_loads
from clinicmart.plans.incremental.nightly import merge_nightly_load
from clinicmart.sources.store import SMALL_FILES_PER_PARTITION, TableStore
from clinicmart.sources.tables import read_table
from clinicmart.sqltext import load_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    counted_work,
    make_table,
    open_duckdb,
    collect_tuples,
)


def test_merge_is_independent_of_load_boundaries_order_and_replays(
    spark, tiny_dir, tmp_path
):
    appointments_df = read_table(spark, tiny_dir, "appointments")
    empty_load, early_load, late_load = split_into_loads(
        appointments_df, [date(2000, 1, 1), date(2023, 5, 5)]
    ).items()
    for load_id, load_df in (empty_load, late_load, late_load, early_load, late_load):
        tables = merge_nightly_load(load_df, load_id, str(tmp_path)).tables

    latest_sql = load_sql("upsert_latest_appointments")
    assert_matches_sql(
        tables["appointments"].select(*open_duckdb(tiny_dir).sql(latest_sql).columns),
        latest_sql,
        tiny_dir,
    )
    assert_matches_sql(
        tables["patient_totals"], load_sql("refresh_patient_totals"), tiny_dir
    )
    funnel_sql = f"SELECT * EXCLUDE (change_type) FROM ({load_sql('refresh_monthly_funnel')}) WHERE change_type <> 'deleted'"
    assert_matches_sql(tables["funnel"], funnel_sql, tiny_dir)
    quarantine_df = TableStore(spark, str(tmp_path / "current")).read(
        appointments.QUARANTINE_TABLE
    )
    assert (
        quarantine_df.count()
        == appointments_df.where("appointment_id IS NULL").count()
        > 0
    )


def test_merge_supports_schema_evolution_and_changed_partition_size(spark, tmp_path):
    def make_load(*versions):
        return make_table(
            spark,
            "appointments",
            [{"row_ord": row_ord, "appointment_id": key} for row_ord, key in versions],
        )

    store = TableStore(spark, str(tmp_path))
    appointments.merge_appointments(
        store, "first", make_load((1, 15), (2, 25)), ids_per_part=10
    )
    appointments.merge_appointments(
        store,
        "second",
        make_load((3, 25)).withColumn("room", lit("A")),
        ids_per_part=1000,
    )
    stored_df = store.read(appointments.CURRENT_TABLE).select(
        "appointment_id", "versions", "room"
    )
    assert_same_rows(collect_tuples(stored_df), [(15, 1, None), (25, 2, "A")])


def test_correction_moves_appointment_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    def make_load(*versions):
        defaults = {
            "clinic_id": "C1",
            "clinic_tier": "premium",
            "acquisition_channel": "Search",
            "revenue_usd": 10.0,
        }
        rows = [
            {
                "row_ord": row_ord,
                "appointment_id": key,
                "appointment_day": datetime(2024, month, 1),
                **defaults,
            }
            for row_ord, key, month in versions
        ]
        return make_table(spark, "appointments", rows)

    store = TableStore(spark, str(tmp_path))
    funnel.refresh_funnel(store, "first", make_load((10, 1, 1), (11, 2, 2), (12, 3, 3)))
    # Appointment 1 moves to March, a stale version of appointment 2 arrives late, and appointment 4 is new.
    funnel.refresh_funnel(store, "second", make_load((20, 1, 3), (5, 2, 9), (21, 4, 4)))

    assert_same_rows(
        collect_tuples(
            funnel.funnel_changes(store).select(
                "yearmonth", "total_leads", "total_revenue", "change_type"
            )
        ),
        [
            ("2024-01", 0, 0.0, "deleted"),
            ("2024-02", 1, 10.0, "unchanged"),
            ("2024-03", 2, 20.0, "updated"),
            ("2024-04", 1, 10.0, "inserted"),
        ],
    )
    before, after = (
        store.state(changes_ago).parts(funnel.FUNNEL_TABLE) for changes_ago in (1, 0)
    )
    assert sorted(after) == ["2024-02", "2024-03", "2024-04"]
    assert [month for month in after if after[month] == before.get(month)] == [
        "2024-02"
    ]


def test_quarantine_preserves_all_columns_for_reprocessing(
    spark, tiny_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(queries, "scratch_folder", lambda *_: str(tmp_path))
    queries.upsert_latest_appointments(spark, tiny_dir)
    quarantine_df = TableStore(spark, str(tmp_path)).read(appointments.QUARANTINE_TABLE)
    assert quarantine_df.columns == read_table(spark, tiny_dir, "appointments").columns


def make_load_batch(ids_df, day):
    """Build a load with one version per ID, with ``row_ord`` values higher than those of earlier days."""
    return ids_df.select(
        col("id").alias("appointment_id"),
        (col("id") + day * 10**6).alias("row_ord"),
        lit(date(2024, 1, day)).alias("loaded_on"),
    )


def shuffle_file_sizes(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    sizes = {}
    for path in (
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    ):
        with suppress(FileNotFoundError):
            sizes[path] = path.stat().st_size
    return sizes


@pytest.mark.parametrize(
    ("merge", "table"),
    [
        (appointments.merge_appointments, appointments.CURRENT_TABLE),
        (funnel.refresh_funnel, funnel.CONTRIBUTIONS_TABLE),
    ],
)
def test_single_version_appointments_are_not_shuffled(spark, tmp_path, merge, table):
    # Use a synthetic, incompressible 1 kB payload so that shuffling full rows is visible in the shuffle size.
    payload = concat(
        *(sha2(concat_ws(":", "row_ord", lit(salt)), 512) for salt in range(8))
    )
    empty_df = make_table(spark, "appointments", [])
    store = TableStore(spark, str(tmp_path))
    existing_files = shuffle_file_sizes(spark)
    for day, ids_df in enumerate(
        [spark.range(0, 3000, 1, 2), spark.range(2980, 4000, 1, 2)], start=1
    ):
        load_df = make_load_batch(ids_df, day).withColumn(
            "acquisition_channel", payload
        )
        merge(
            store,
            str(day),
            load_df.unionByName(empty_df, allowMissingColumns=True),
            ids_per_part=1000,
        )

    shuffle_bytes = sum(
        size
        for path, size in shuffle_file_sizes(spark).items()
        if path not in existing_files
    )
    assert shuffle_bytes < 4000 * 1024 / 10
    expected = [
        (key, key + (1 if key < 2980 else 2) * 10**6, True) for key in range(4000)
    ]
    stored_df = store.read(table).select(
        "appointment_id", "row_ord", col("acquisition_channel") == payload
    )
    assert sorted(collect_tuples(stored_df)) == expected


@pytest.mark.parametrize("filter_words", [1, 8])
def test_saturated_filter_does_not_change_merge_results(
    spark, tmp_path, monkeypatch, filter_words
):
    monkeypatch.setattr(grouping, "FILTER_WORDS", filter_words)
    store = TableStore(spark, str(tmp_path))
    appointments.merge_appointments(
        store, "late", make_load_batch(spark.range(200, 600, 1, 2), day=2)
    )
    appointments.merge_appointments(
        store, "early", make_load_batch(spark.range(0, 400, 1, 2), day=1)
    )

    stored_df = store.read(appointments.CURRENT_TABLE)
    actual_df = stored_df.select(
        "appointment_id", "versions", F.day("first_loaded_on"), F.day("loaded_on")
    )
    assert sorted(collect_tuples(actual_df)) == [
        (key, *[(1, 1, 1), (2, 1, 2), (1, 2, 2)][key // 200]) for key in range(600)
    ]


def test_merge_limits_small_files_per_partition(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for day, num_tasks in enumerate(
        [3 * SMALL_FILES_PER_PARTITION, *[SMALL_FILES_PER_PARTITION - 1] * 2], start=1
    ):
        appointments.merge_appointments(
            store, str(day), make_load_batch(spark.range(day, 301, 3, num_tasks), day)
        )
        stored_df = store.read(appointments.CURRENT_TABLE)
        assert len(stored_df.inputFiles()) <= SMALL_FILES_PER_PARTITION
        assert stored_df.count() == 100 * day


def test_merge_avoids_extra_scans_for_file_counts_and_empty_store(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))

    def measure_rows_read(ids_df, day):
        make_load_batch(ids_df, day).write.parquet(
            path := str(tmp_path / f"load-{day}")
        )
        with counted_work(spark, tmp_path / f"work-{day}") as metrics:
            appointments.merge_appointments(store, str(day), spark.read.parquet(path))
        return metrics["rows_read"]

    # Three scans find IDs, multi-version and single-version rows; two load-only scans find quarantined rows and affected partitions.
    assert 5000 < measure_rows_read(spark.range(0, 5000, 1, 2), day=1) < 4 * 5000 + 100
    assert (
        5000
        < measure_rows_read(spark.range(4990, 5490, 1, 2), day=2)
        < 3 * 5000 + 5 * 500 + 100
    )
    assert sorted(
        collect_tuples(
            store.read(appointments.CURRENT_TABLE).groupBy("versions").count()
        )
    ) == [(1, 5480), (2, 10)]


def test_duplicates_null_ids_and_nans_are_merged_or_quarantined(spark, tmp_path):
    def make_load(*versions):
        rows = [
            dict(zip(("row_ord", "appointment_id", "revenue_usd"), version))
            for version in versions
        ]
        return make_table(spark, "appointments", rows)

    store = TableStore(spark, str(tmp_path))
    nan = float("nan")
    appointments.merge_appointments(
        store, "only rivals", make_load((1, 7, 5.0), (1, 7, 5.0), (2, None, nan))
    )
    appointments.merge_appointments(
        store, "no rivals", make_load((3, 8, nan), (4, -9, 1.0))
    )
    appointments.merge_appointments(store, "empty", make_load())
    appointments.merge_appointments(
        store, "both", make_load((5, 7, None), (None, 10, 2.0), (6, None, 3.0))
    )

    stored_df = store.read(appointments.CURRENT_TABLE).select(
        "appointment_id", "row_ord", "revenue_usd", "versions"
    )
    assert_same_rows(
        collect_tuples(stored_df),
        [(7, 5, None, 3), (8, 3, None, 1), (-9, 4, 1.0, 1), (10, None, None, 1)],
    )
    quarantine_df = store.read(appointments.QUARANTINE_TABLE).select(
        "row_ord", isnan("revenue_usd")
    )
    assert sorted(collect_tuples(quarantine_df)) == [(2, True), (6, False)]
