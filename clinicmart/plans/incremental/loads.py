"""Split the appointment log into loads and report on late-arriving data."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_add, last_day, when

from clinicmart.functions.amounts import cents, cents_to_dollars, sum_or_zero
from clinicmart.functions.base import all_of, all_not_null
from clinicmart.functions.dates import (
    to_calendar_date,
    days_between,
    month_label,
    to_month_index,
)


def split_into_loads(
    appointments: DataFrame, cutoff_dates: Sequence[date]
) -> dict[str, DataFrame]:
    """Split a log into consecutive loads keyed by load id. Each cutoff is the first ``loaded_on`` of the next load."""
    loads = {}
    for start, end in pairwise([None, *sorted(cutoff_dates), None]):
        bounds = ([col("loaded_on") >= start] if start else []) + (
            [col("loaded_on") < end] if end else []
        )
        loads[f"{start or ''}..{end or ''}"] = appointments.where(all_of(bounds))
    return loads


def summarize_late_arrivals(appointments: DataFrame) -> DataFrame:
    """Summarize late row counts and delays per appointment month, to help size the refresh lookback window.

    A row is on time up to the day after its appointment, and a month closes on the first of the next.
    The percentile is exact: it is computed from row counts per month and delay in days.
    """
    delay = days_between("appointment_day", "loaded_on")
    is_after_close = col("loaded_on") > date_add(
        last_day(to_calendar_date("appointment_day")), 1
    )
    delay_counts = (
        appointments.where(all_not_null("appointment_day"))
        .groupBy(to_month_index("appointment_day").alias("month"), delay.alias("delay"))
        .agg(
            count("*").alias("rows"),
            count_if(is_after_close).alias("after_close"),
            sum_or_zero(cents(), is_after_close).alias("after_close_cents"),
        )
    )
    month_window = Window.partitionBy("month")
    reaches_p99 = (
        F.sum("rows").over(month_window.orderBy("delay")) * 100
        >= F.sum("rows").over(month_window) * 99
    )
    return (
        delay_counts.withColumn("covers_most", reaches_p99)
        .groupBy("month")
        .agg(
            month_label("month").alias("yearmonth"),
            F.sum("rows").alias("n_rows"),
            sum_or_zero("rows", col("delay") > 1).alias("late_rows"),
            F.sum("after_close").alias("after_close_rows"),
            cents_to_dollars(F.sum("after_close_cents")).alias("after_close_revenue"),
            F.max("delay").alias("max_delay_days"),
            F.min(when(col("covers_most"), col("delay"))).alias("p99_delay_days"),
        )
        .drop("month")
    )
