"""Booking pace: each clinic's advance bookings as of every Monday, compared with the prior year and final totals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    least,
    lit,
    sequence,
    unix_date,
    weekday,
)

from clinicmart.functions.amounts import safe_divide, sum_or_zero
from clinicmart.functions.base import all_not_null
from clinicmart.functions.cleaning import is_no_show
from clinicmart.functions.dates import to_calendar_date
from clinicmart.operators.grouping import get_latest_versions
from clinicmart.operators.joins import broadcast_if_small
from clinicmart.schemas import ROW_ORDER

HORIZON_WEEKS = 4
WEEKS_PER_YEAR = 52


def compute_booking_pace(
    appointments: DataFrame, treatments: DataFrame, horizon_weeks: int = HORIZON_WEEKS
) -> DataFrame:
    """Count final and already-booked appointments over the next ``horizon_weeks``, per clinic and Monday.

    Only the latest version of each appointment is used. Appointments are pre-aggregated by week and
    lead time in weeks, so only those aggregates are exploded across the Monday snapshots.
    """
    versions = appointments.where(all_not_null("appointment_id")).select(
        "appointment_id",
        ROW_ORDER,
        "clinic_id",
        "treatment_id",
        _week_start_epoch_day("appointment_day").alias("week"),
        _week_start_epoch_day("scheduled_day").alias("booked_week"),
        is_no_show().alias("missed"),
    )
    weeks_ahead = least(
        (col("week") - col("booked_week")) / 7, lit(horizon_weeks)
    ).alias("weeks_ahead")
    weekly = (
        get_latest_versions(versions, "appointment_id")
        .where(all_not_null("clinic_id", "week", "booked_week"))
        .join(
            broadcast_if_small(treatments.select("treatment_id", "base_price")),
            "treatment_id",
            "left",
        )
        .groupBy("clinic_id", "week", weeks_ahead)
        .agg(
            count("*").alias("booked"),
            F.sum("base_price").alias("value"),
            count_if("missed").alias("missed"),
        )
    )

    is_already_booked = col("weeks_ahead") > col("weeks_back")
    snapshots = (
        weekly.withColumn(
            "weeks_back", explode(sequence(lit(0), lit(horizon_weeks - 1)))
        )
        .groupBy("clinic_id", (col("week") - 7 * col("weeks_back")).alias("as_of_date"))
        .agg(
            F.sum("booked").alias("final_appointments"),
            sum_or_zero("booked", is_already_booked).alias("on_books"),
            sum_or_zero("value", is_already_booked).alias("booked_value"),
            sum_or_zero("missed", is_already_booked).alias("later_no_shows"),
        )
    )
    prior_year_window = (
        Window.partitionBy("clinic_id")
        .orderBy("as_of_date")
        .rangeBetween(*[-7 * WEEKS_PER_YEAR] * 2)
    )
    return (
        snapshots.withColumn(
            "prior_year_on_books", F.max("on_books").over(prior_year_window)
        )
        .withColumn("pace_ratio", safe_divide("on_books", "prior_year_on_books"))
        .withColumn("as_of_date", date_from_unix_date("as_of_date"))
    )


def _week_start_epoch_day(timestamp_col: str) -> Column:
    """Return the Monday of the timestamp's week, in days since the Unix epoch."""
    return unix_date(to_calendar_date(timestamp_col)) - weekday(
        to_calendar_date(timestamp_col)
    )
