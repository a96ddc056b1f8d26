"""No-show rates and rolling activity metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    inline,
    least,
    lit,
    sort_array,
    unix_date,
    when,
)

from clinicmart.functions.amounts import (
    cents,
    cents_to_dollars,
    safe_divide,
    sum_or_zero,
)
from clinicmart.functions.bands import age_band, lead_time_bucket
from clinicmart.functions.base import all_not_null, with_neighbours
from clinicmart.functions.cleaning import is_attended, is_no_show
from clinicmart.functions.dates import to_calendar_date
from clinicmart.operators.grouping import aggregate_with_subtotals


def no_show_rates(appointments: DataFrame) -> DataFrame:
    """Compute no-show rates by lead time and age band, with all subtotals and the risk relative to the overall rate.

    The log is pre-aggregated by patient, lead time and age band, so the subtotals expand those
    aggregates instead of the raw rows.
    """
    banded = appointments.withColumns(
        {"lead_time_bucket": lead_time_bucket(), "age_band": age_band()}
    )
    per_patient = banded.groupBy("lead_time_bucket", "age_band", "patient_id").agg(
        count("*").alias("booked"), count_if(is_no_show()).alias("missed")
    )
    rates = aggregate_with_subtotals(
        per_patient,
        {"lead_time_bucket": "lead", "age_band": "age"},
        appointments=F.sum("booked"),
        patients=count_distinct("patient_id"),
        no_shows=F.sum("missed"),
        no_show_rate=safe_divide(F.sum("missed"), F.sum("booked")),
    )
    overall_rate = F.max(when(col("grain") == "total", col("no_show_rate"))).over(
        Window.partitionBy()
    )
    return rates.withColumn(
        "relative_risk", safe_divide("no_show_rate", overall_rate)
    ).drop("grain")


def estimate_reminder_effect(appointments: DataFrame) -> DataFrame:
    """Compare each clinic's no-show rate for reminded bookings with the rate expected without a reminder.

    Reminders mostly go to bookings with long lead times, which are missed more often anyway, so the raw
    rates are confounded. ``expected_rate`` therefore uses unreminded bookings with the same lead time and
    age band as controls, from the same clinic or, as a fallback, the whole network. Bookings with no
    controls at either level are counted as ``unmatched`` and assumed to be unaffected. Every clinic in
    the log is included.
    """
    is_reminded = col("reminder_sent") == 1
    is_control = col("reminder_sent") == 0
    lead_and_age = lead_time_bucket().alias("lead"), age_band().alias("age")
    strata = (
        appointments.where(all_not_null("clinic_id"))
        .groupBy("clinic_id", *lead_and_age)
        .agg(
            count_if(is_reminded).alias("reminded"),
            count_if(is_reminded & is_no_show()).alias("missed"),
            count_if(is_control).alias("controls"),
            count_if(is_control & is_no_show()).alias("controls_missed"),
        )
    )
    network_totals = (
        F.sum(name).over(Window.partitionBy("lead", "age"))
        for name in ("controls_missed", "controls")
    )
    strata = strata.withColumn(
        "usual_rate",
        coalesce(
            safe_divide("controls_missed", "controls"), safe_divide(*network_totals)
        ),
    )
    observed = F.sum("missed")
    expected = F.sum(coalesce(col("reminded") * col("usual_rate"), "missed"))
    return strata.groupBy("clinic_id").agg(
        F.sum("reminded").alias("reminded"),
        sum_or_zero("reminded", ~all_not_null("usual_rate")).alias("unmatched"),
        safe_divide(observed, F.sum("reminded")).alias("no_show_rate"),
        safe_divide(expected, F.sum("reminded")).alias("expected_rate"),
        (expected - observed).alias("no_shows_avoided"),
    )


def trailing_activity(appointments: DataFrame, days: int = 28) -> DataFrame:
    """Compute each clinic's rolling appointment count, no-show rate, revenue and exact distinct patient count.

    Each visit marks the patient as active for ``days`` days or until their next visit, whichever is sooner.
    Emitting +1 at the start and -1 at the end of each interval turns the distinct count into a running
    sum, which avoids duplicating rows into every window that contains them.
    """
    epoch_day = unix_date(to_calendar_date("appointment_day"))
    valid_appointments = appointments.where(
        all_not_null("clinic_id", "appointment_day")
    ).withColumn("day", epoch_day)
    daily = valid_appointments.groupBy("clinic_id", "day").agg(
        count("*").alias("booked"),
        count_if(is_no_show()).alias("missed"),
        F.sum(cents()).alias("cents"),
    )
    active_intervals = (
        valid_appointments.where(all_not_null("patient_id") & is_attended())
        .groupBy("clinic_id", "patient_id")
        .agg(sort_array(collect_set("day")).alias("days"))
        .select("clinic_id", inline(with_neighbours("days")))
        .select(
            "clinic_id",
            col("value").alias("opens"),
            least(col("value") + days, "after").alias("closes"),
        )
    )
    patient_deltas = (
        active_intervals.unpivot("clinic_id", ["opens", "closes"], "end", "day")
        .groupBy("clinic_id", "day")
        .agg(F.sum(when(col("end") == "opens", 1).otherwise(-1)).alias("net_patients"))
    )

    cumulative_window = Window.partitionBy("clinic_id").orderBy("day")
    trailing_window = cumulative_window.rangeBetween(1 - days, 0)
    booked, missed, revenue = (
        F.sum(name).over(trailing_window) for name in ("booked", "missed", "cents")
    )
    return (
        daily.unionByName(patient_deltas, allowMissingColumns=True)
        .select(
            "clinic_id",
            date_from_unix_date("day").alias("appt_date"),
            booked.alias(f"appointments_{days}d"),
            safe_divide(missed, booked).alias(f"no_show_rate_{days}d"),
            cents_to_dollars(revenue).alias(f"revenue_{days}d"),
            coalesce(F.sum("net_patients").over(cumulative_window), lit(0)).alias(
                f"active_patients_{days}d"
            ),
            "booked",
        )
        .where(all_not_null("booked"))
        .drop("booked")
    )
