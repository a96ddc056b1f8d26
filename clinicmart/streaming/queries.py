"""Run the streaming jobs as backfills over stored tables.

Each table is replayed in several batches, with the query stopped and restarted between them. Each
job writes to a new output in a scratch directory, which is then read back and returned.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx
from pyspark.sql.streaming import StreamingQuery

from clinicmart.periods import LOAD_CUTS
from clinicmart.runtime.scratch import scratch_folder
from clinicmart.schemas import ROW_ORDER, TIME_COLUMNS
from clinicmart.sources.store import TableStore
from clinicmart.sources.tables import read_table, read_tables
from clinicmart.streaming import (
    appointments,
    cohorts,
    first_visits,
    plan_matches,
    sessions,
    visits,
)
from clinicmart.streaming.feeds import (
    ReplayedTable,
    delivery_by_range,
    delivery_round_robin,
    replay,
)
from clinicmart.streaming.sinks import read_appended

DELIVERIES = 3


def stream_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each load to the appointment fact table and return its main columns."""
    appointments_df, clinics_df = read_tables(
        spark, data_dir, "appointments", "clinics"
    )
    fact_df = _run_append_stream(
        lambda stream_df, output_dir: appointments.start_fact_append(
            stream_df, clinics_df, output_dir
        ),
        _replay_by_load_date(appointments_df),
    )
    key_columns = (ROW_ORDER, "patient_id", "clinic_id", "appt_date", "appt_yearmonth")
    return fact_df.select(
        *key_columns, "no_show", "is_first_visit", "revenue_usd", "monthly_rent_usd"
    )


def stream_daily_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily appointments, no-shows and revenue per clinic, including late-arriving rows."""
    columns = (
        "loaded_on",
        "clinic_id",
        "appointment_day",
        "no_show",
        "is_first_visit",
        "revenue_usd",
    )
    appointments_df = read_table(spark, data_dir, "appointments").select(*columns)
    return _run_update_stream(
        appointments.start_daily_attendance, _replay_by_load_date(appointments_df)
    ).read(appointments.DAILY_ATTENDANCE)


def stream_booking_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each patient's bookings into sessions."""
    appointments_df = read_table(spark, data_dir, "appointments").select(
        "loaded_on", "patient_id", *TIME_COLUMNS
    )
    return _run_update_stream(
        sessions.start_booking_sessions, _replay_by_load_date(appointments_df)
    ).read(sessions.SESSIONS)


def stream_first_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw appointment with its visit number and the patient's no-show history."""
    raw_df = read_table(spark, data_dir, "appointments_raw").select(
        ROW_ORDER, "patient_id", "no_show"
    )
    (boundaries,) = raw_df.agg(
        percentile_approx(
            ROW_ORDER, [i / DELIVERIES for i in range(1, DELIVERIES)], 100
        )
    ).first()
    ordered_replay = ReplayedTable(
        raw_df, delivery_by_range(ROW_ORDER, boundaries or ())
    )
    return _run_update_stream(first_visits.start_first_visits, ordered_replay).read(
        first_visits.FLAGGED_ROWS
    )


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the visit stream."""
    return _run_append_stream(
        visits.start_unique_visits,
        _replay_round_robin(read_table(spark, data_dir, "visits")),
    )


def stream_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active patients per cohort and month, reassigning a patient's cohort when an earlier visit arrives."""
    visits_df = read_table(spark, data_dir, "visits").select("patient_id", "visit_date")
    return cohorts.read_cohort_activity(
        _run_update_stream(
            cohorts.start_cohort_activity, _replay_round_robin(visits_df)
        )
    )


def stream_plan_visit_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits that fall within the first 90 days of a care plan."""
    replayed_tables = map(
        _replay_round_robin, read_tables(spark, data_dir, "care_plans", "visits")
    )
    return _run_update_stream(plan_matches.start_plan_matches, *replayed_tables).read(
        plan_matches.MATCHES
    )


def _replay_by_load_date(appointments_df: DataFrame) -> ReplayedTable:
    return ReplayedTable(appointments_df, delivery_by_range("loaded_on", LOAD_CUTS))


def _replay_round_robin(table: DataFrame) -> ReplayedTable:
    return ReplayedTable(table, delivery_round_robin(DELIVERIES))


def _run_append_stream(
    start_query: Callable[[DataFrame, str], StreamingQuery], table: ReplayedTable
) -> DataFrame:
    spark = table.stream.sparkSession
    output_dir = scratch_folder(spark, "stream")
    replay(lambda: start_query(table.stream, output_dir), table)
    return read_appended(spark, output_dir)


def _run_update_stream(
    start_query: Callable[..., StreamingQuery], *tables: ReplayedTable
) -> TableStore:
    spark = tables[0].stream.sparkSession
    store = TableStore(spark, scratch_folder(spark, "stream"))
    replay(lambda: start_query(*(table.stream for table in tables), store), *tables)
    return store
