"""Sessionize each patient's bookings.

Spark's session windows either need a watermark, which drops late rows, or re-emit the full result in
every batch. Instead, sessions are stored in monthly partitions. A batch reads only the months near its
bookings and rewrites only the partitions of the sessions it creates, extends or merges.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit
from pyspark.sql.streaming import StreamingQuery

from clinicmart.functions.base import all_not_null
from clinicmart.functions.cleaning import to_flag
from clinicmart.functions.dates import days_between, epoch
from clinicmart.operators.joins import join_lookup, filter_overlapping_period
from clinicmart.operators.ordering import (
    OrderedRows,
    preceding_max,
    lead_columns,
    running_sum,
)
from clinicmart.runtime.scratch import materialize
from clinicmart.schemas import TIME_COLUMNS
from clinicmart.sources.store import (
    StoreState,
    TableStore,
    month_partition,
    collect_months_in_range,
    collect_partition_names,
)
from clinicmart.streaming.sinks import start_updating

SESSIONS = "booking_sessions"
SESSION_GAP = timedelta(minutes=30)

_MAX_SESSION_DAYS_KEY = "days of the longest session"


def start_booking_sessions(
    appointments: DataFrame,
    store: TableStore,
    gap: timedelta = SESSION_GAP,
    interval: str | None = None,
) -> StreamingQuery:
    """Update sessions incrementally. Inactivity longer than ``gap`` ends a session; a late row can merge two."""
    bookings = appointments.where(all_not_null("patient_id", "scheduled_day")).select(
        "patient_id", *TIME_COLUMNS
    )
    return start_updating(bookings, store, partial(add_bookings, gap=gap), interval)


def add_bookings(
    state: StoreState, bookings: DataFrame, gap: timedelta = SESSION_GAP
) -> None:
    """Merge a micro-batch of bookings into the stored sessions.

    Bookings in the same time bucket of width ``gap`` always share a session, so they are pre-aggregated.
    A hot key's partial sessions are then sorted in ranges distributed across the cluster.
    """
    time_bucket = floor(
        (col("session_start") - epoch()).cast("bigint") / gap.total_seconds()
    )
    single_booking_sessions = bookings.select(
        "patient_id",
        col("scheduled_day").alias("session_start"),
        col("scheduled_day").alias("session_end"),
        lit(1).alias("n_rows"),
        col("appointment_day").alias("furthest_appointment"),
    )
    incoming_sessions = _merge_sessions(single_booking_sessions, time_bucket)
    booked_at = col("scheduled_day")
    max_duration = timedelta(days=state.layout.get(_MAX_SESSION_DAYS_KEY, 0))
    candidates = state.read(
        SESSIONS,
        collect_months_in_range(
            bookings, booked_at - (gap + max_duration), booked_at + gap
        ),
        like=incoming_sessions,
    )
    overlapping_sessions = filter_overlapping_period(
        candidates,
        col("session_start") - gap,
        col("session_end") + gap,
        bookings,
        "scheduled_day",
    )
    stored_sessions = join_lookup(
        overlapping_sessions,
        bookings.select("patient_id").distinct(),
        ["patient_id"],
        ["session_start"],
        "inner",
    )

    partial_sessions = stored_sessions.withColumn("is_new", lit(False)).unionByName(
        incoming_sessions.withColumn("is_new", lit(True))
    )
    starts_session = to_flag(
        coalesce(col("session_start") > col("reached") + gap, lit(True))
    )
    merges_with_next = col("next.session_start") <= col("session_end") + gap
    changed_sessions = materialize(
        OrderedRows.of(
            materialize(partial_sessions), ["patient_id"], ["session_start", "is_new"]
        )
        .add(reached=preceding_max("session_end"), next=lead_columns("session_start"))
        .add(session_no=running_sum(starts_session))
        .rows()
        .where(col("is_new") | (starts_session == 0) | merges_with_next)
    )

    merged_sessions = _merge_sessions(changed_sessions, col("session_no"))
    partition_expr = month_partition("session_start")
    affected_partitions = collect_partition_names(changed_sessions, partition_expr)
    unchanged_sessions = state.read(
        SESSIONS, affected_partitions, like=incoming_sessions
    ).join(changed_sessions, ["patient_id", "session_start"], "left_anti")
    state.replace(
        SESSIONS,
        unchanged_sessions.unionByName(merged_sessions),
        partition_expr,
        affected_partitions,
    )
    batch_max_days = (
        merged_sessions.agg(
            F.max(days_between("session_start", "session_end"))
        ).first()[0]
        or 0
    )
    state.layout[_MAX_SESSION_DAYS_KEY] = max(max_duration.days, batch_max_days + 1)


def _merge_sessions(partial_sessions: DataFrame, session_key: Column) -> DataFrame:
    return (
        partial_sessions.groupBy("patient_id", session_key.alias("session"))
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("n_rows").alias("n_rows"),
            F.max("furthest_appointment").alias("furthest_appointment"),
        )
        .drop("session")
    )
