"""Streaming jobs that update the fact table and daily attendance from the appointment feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, year
from pyspark.sql.streaming import StreamingQuery

from clinicmart.functions.amounts import safe_divide, sum_dollars
from clinicmart.functions.base import all_not_null
from clinicmart.functions.cleaning import is_attended, is_no_show
from clinicmart.functions.dates import to_calendar_date
from clinicmart.plans.marts.fact import build_fact_appointments
from clinicmart.sources.store import StoreState, TableStore
from clinicmart.streaming.sinks import start_appending, start_updating

DAILY_ATTENDANCE = "daily_attendance"

_CLINIC_DAY_KEYS = ["clinic_id", "appt_date"]


def start_fact_append(
    appointments: DataFrame,
    clinics: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append appointments to a fact table partitioned by month, applying the same cleaning as the batch build."""
    return start_appending(
        build_fact_appointments(appointments, clinics),
        folder,
        ["appt_yearmonth"],
        interval,
    )


def start_daily_attendance(
    appointments: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Aggregate counts and revenue per clinic and day, upserting the rows changed by each micro-batch.

    The state is one row per clinic and day, so it grows with the number of days, not with appointment volume.
    """
    daily_metrics = (
        appointments.where(all_not_null("clinic_id", "appointment_day"))
        .groupBy("clinic_id", to_calendar_date("appointment_day").alias("appt_date"))
        .agg(
            count("*").alias("appointments"),
            count_if(is_no_show()).alias("no_shows"),
            count_if("is_first_visit").alias("new_patients"),
            sum_dollars().alias("revenue"),
            safe_divide(count_if(is_attended()), count("*")).alias("show_up_rate"),
        )
    )
    return start_updating(daily_metrics, store, _upsert_days, interval)


def _upsert_days(state: StoreState, days: DataFrame) -> None:
    state.merge(
        DAILY_ATTENDANCE,
        days,
        year("appt_date"),
        lambda old, new: old.join(new, _CLINIC_DAY_KEYS, "left_anti").unionByName(new),
    )
