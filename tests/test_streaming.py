"""Tests for streaming jobs with late-arriving data, failed batches and restarts."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, expr, lit, make_dt_interval, when

from clinicmart.schemas import get_schema_ddl
from clinicmart.session import session_settings
from clinicmart.sources.store import StoreState, TableStore
from clinicmart.streaming import (
    appointments,
    cohorts,
    first_visits,
    plan_matches,
    sessions,
    visits,
)
from clinicmart.streaming.feeds import read_feed
from clinicmart.streaming.sinks import read_appended, start_appending
from tests.support import assert_same_rows, make_table, collect_tuples

BASE_TIME = datetime(2024, 1, 31, 9)


class Feed:
    def __init__(self, spark, tmp_path, name):
        self.spark = spark
        self.name = name
        self.folder = tmp_path / name
        self.folder.mkdir()
        self.stream = read_feed(spark, str(self.folder), get_schema_ddl(name))

    def deliver(self, *rows):
        make_table(self.spark, self.name, rows).coalesce(1).write.mode(
            "append"
        ).parquet(str(self.folder))


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "out"))


@pytest.mark.parametrize("fails_after_storing", [False, True])
def test_failed_batch_is_counted_exactly_once(
    spark, tmp_path, store, monkeypatch, fails_after_storing
):
    def failing_apply(*args):
        if fails_after_storing:
            TableStore.apply(store, *args)
        raise InterruptedError

    feed = Feed(spark, tmp_path, "appointments")
    row = {"clinic_id": "C1", "appointment_day": BASE_TIME, "revenue_usd": 1.1}
    feed.deliver(row, row)
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(store, "apply", failing_apply)
        appointments.start_daily_attendance(feed.stream, store).awaitTermination()

    feed.deliver(row | {"no_show": "Yes"})
    appointments.start_daily_attendance(feed.stream, store).awaitTermination()
    assert_same_rows(
        collect_tuples(store.read(appointments.DAILY_ATTENDANCE)),
        [("C1", BASE_TIME.date(), 3, 1, 0, 3.3, 2 / 3)],
    )


def test_append_writes_one_file_per_small_partition_and_splits_large_partition(
    spark, tmp_path
):
    df = spark.range(40_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS value", "least(id % 100, 3) AS part"
    )
    df.write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(df.schema).parquet(str(tmp_path / "in"))
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    ):
        start_appending(stream, str(tmp_path / "out"), ["part"]).awaitTermination()

    file_counts = [
        len(list((tmp_path / "out").rglob(f"part={partition}/*.parquet")))
        for partition in range(4)
    ]
    assert file_counts[:3] == [1, 1, 1] and file_counts[3] > 1
    assert read_appended(spark, str(tmp_path / "out")).count() == 40_000


def test_late_booking_merges_sessions_across_month_boundary(spark, tmp_path, store):
    feed = Feed(spark, tmp_path, "appointments")
    start = datetime(2024, 1, 31, 23, 30)

    def process_bookings(*offsets):
        feed.deliver(
            *(
                {"patient_id": 1, "scheduled_day": start + timedelta(minutes=offset)}
                for offset in offsets
            )
        )
        sessions.start_booking_sessions(feed.stream, store).awaitTermination()
        return [
            ((row.session_start - start) / timedelta(minutes=1), row.n_rows)
            for row in sorted(store.read(sessions.SESSIONS).collect())
        ]

    assert process_bookings(0, 60, 90.5) == [(0, 1), (60, 1), (90.5, 1)]
    assert process_bookings(30) == [(0, 3), (90.5, 1)]


def test_late_arriving_visit_moves_patient_to_earlier_cohort(spark, tmp_path, store):
    feed = Feed(spark, tmp_path, "visits")
    for day in (date(2024, 2, 1), date(2023, 12, 31)):
        feed.deliver({"visit_id": str(day), "patient_id": "p", "visit_date": day})
        cohorts.start_cohort_activity(feed.stream, store).awaitTermination()
    assert_same_rows(
        collect_tuples(cohorts.read_cohort_activity(store)),
        [("2023-12", "2023-12", 0, 1, 1), ("2023-12", "2024-02", 2, 1, 1)],
    )


def test_no_show_streak_spans_batches_and_out_of_order_rows_fail(
    spark, tmp_path, store
):
    feed = Feed(spark, tmp_path, "appointments_raw")

    def process_batch(*rows):
        feed.deliver(
            *({"row_ord": row_ord, "no_show": no_show} for row_ord, no_show in rows)
        )
        first_visits.start_first_visits(feed.stream, store).awaitTermination()

    process_batch((20, "Yes"), (10, "No"))
    process_batch((30, "Yes"), (50, "Yes"), (40, None))
    with pytest.raises(StreamingQueryException, match="Row 15 arrived after row 50"):
        process_batch((15, "No"))
    flagged = (
        store.read(first_visits.FLAGGED_ROWS)
        .orderBy("row_ord")
        .drop("row_ord", "patient_id")
    )
    assert collect_tuples(flagged) == [
        (1, True, 0, 0),
        (2, False, 0, 1),
        (3, False, 1, 2),
        (4, False, 2, 0),
        (5, False, 2, 1),
    ]


def test_plan_matching_avoids_pairwise_comparison_on_skewed_key(spark, tmp_path, store):
    plan_feed = Feed(spark, tmp_path, "care_plans")
    visit_feed = Feed(spark, tmp_path, "visits")
    join_key = {"patient_id": "guest", "treatment_id": "T1"}
    start = date(2024, 1, 2)
    ids = range(50_000)

    def make_visit(visit_id, offset_days):
        return {
            **join_key,
            "visit_id": visit_id,
            "visit_date": start + timedelta(days=offset_days),
        }

    visit_feed.deliver(
        make_visit("last day", 90),
        make_visit("too late", 91),
        *(make_visit(f"early {i}", -1) for i in ids),
    )
    plan_matches.start_plan_matches(
        plan_feed.stream, visit_feed.stream, store
    ).awaitTermination()
    plan_feed.deliver(
        *({**join_key, "plan_id": plan_id, "start_date": start} for plan_id in ids)
    )
    visit_feed.deliver(make_visit("last day", 90))
    plan_matches.start_plan_matches(
        plan_feed.stream, visit_feed.stream, store
    ).awaitTermination()
    assert collect_tuples(
        store.read(plan_matches.MATCHES).groupBy("visit_id").count()
    ) == [("last day", len(ids))]


def test_running_query_deduplicates_visits_across_batches(spark, tmp_path):
    feed = Feed(spark, tmp_path, "visits")
    output_dir = str(tmp_path / "out")
    query = visits.start_unique_visits(
        feed.stream, output_dir, interval="100 milliseconds"
    )
    try:
        for ids in ("aab", "bc"):
            feed.deliver(*({"visit_id": visit_id} for visit_id in ids))
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(
        row.visit_id for row in read_appended(spark, output_dir).collect()
    ) == ["a", "b", "c"]


@pytest.mark.parametrize(
    ("update", "table", "columns"),
    [
        (
            first_visits.flag_batch,
            first_visits.HISTORY,
            ["id AS row_ord", "id % 50 AS patient_id", "0 AS missed"],
        ),
        (
            cohorts.add_activity,
            cohorts.PATIENT_MONTHS,
            ["string(id % 50) AS patient_id", "int(24000 + id) AS month"],
        ),
        (
            sessions.add_bookings,
            sessions.SESSIONS,
            [
                "id % 50 AS patient_id",
                "time AS scheduled_day",
                "time AS appointment_day",
            ],
        ),
        (
            plan_matches.add_matches,
            plan_matches.SEEN_PLANS_AND_VISITS,
            [
                "'p' AS patient_id",
                "'T1' AS treatment_id",
                "date(time) AS day",
                "id AS plan_id",
                "string(NULL) AS visit_id",
            ],
        ),
    ],
)
def test_single_row_batch_skips_unaffected_partitions(
    spark, store, monkeypatch, update, table, columns
):
    def read_spy(state, name, *args, **kwargs):
        result = original_read(state, name, *args, **kwargs)
        files_read.extend(result.inputFiles())
        return result

    files_read, original_read = [], StoreState.read
    df = spark.range(101).withColumn(
        "time", expr("TIMESTAMP_NTZ '2022-01-15' + make_dt_interval(int(id * 10))")
    )
    store.apply(
        "history",
        lambda state: update(state, df.where("id < 100").selectExpr(*columns)),
    )
    monkeypatch.setattr(StoreState, "read", read_spy)
    store.apply(
        "one row",
        lambda state: update(state, df.where("id = 100").selectExpr(*columns)),
    )

    before, after = (store.state(changes_ago).parts(table) for changes_ago in (1, 0))
    assert len(after.items() - before.items()) == 1
    assert sum(
        any(f"{folder}/" in path for path in files_read) for folder in before.values()
    ) <= max(len(before) // 8, 1)


def test_skewed_patient_session_is_extended_across_time_slices(
    spark, store, as_on_a_cluster
):
    def make_bookings(ids_df):
        minutes = col("id") * 30 + when(col("id") >= 5000, 1).otherwise(0)
        time = lit(BASE_TIME.isoformat()).cast("timestamp_ntz") + make_dt_interval(
            mins=minutes.cast("int")
        )
        return ids_df.select(
            lit(1).alias("patient_id"),
            time.alias("scheduled_day"),
            time.alias("appointment_day"),
        )

    store.apply(
        "history",
        lambda state: sessions.add_bookings(state, make_bookings(spark.range(12_000))),
    )
    store.apply(
        "one row",
        lambda state: sessions.add_bookings(
            state, make_bookings(spark.range(12_000, 12_001))
        ),
    )
    assert [row.n_rows for row in sorted(store.read(sessions.SESSIONS).collect())] == [
        5000,
        7001,
    ]
