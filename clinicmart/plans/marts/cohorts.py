"""Cohort retention: active patients per acquisition month and activity month.

A patient's cohort is the earliest month with an appointment flagged as a first visit, attended or not.
Cohort size counts only the patients who *attended* in that month. As a result, retention can exceed
100%, and a first-visit flag on a later appointment produces negative period numbers.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count_if,
    explode,
    when,
)

from clinicmart.functions.amounts import percent_rate, safe_divide
from clinicmart.functions.base import all_not_null
from clinicmart.functions.cleaning import is_attended
from clinicmart.functions.dates import month_label, to_month_index


def patient_cohorts(appointments: DataFrame) -> DataFrame:
    """Return ``cohort``, the set of ``active_months`` and ``last_month`` for each patient with a dated appointment.

    This is the only shuffle over the full log. ``active_months`` is bounded by the number of calendar
    months, regardless of how many rows a patient has.
    """
    month = to_month_index("appointment_day")
    return (
        appointments.where(all_not_null("patient_id", "appointment_day"))
        .groupBy("patient_id")
        .agg(
            F.min(when(col("is_first_visit"), month)).alias("cohort"),
            collect_set(when(is_attended(), month)).alias("active_months"),
            F.max(month).alias("last_month"),
        )
    )


def cohort_cells(appointments: DataFrame) -> DataFrame:
    """Count ``active_patients`` per ``cohort`` and ``month`` index, and add ``cohort_size`` to each row."""
    active_counts = (
        patient_cohorts(appointments)
        .where(all_not_null("cohort"))
        .select("cohort", explode("active_months").alias("month"))
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_patients"))
    )
    cohort_size = F.max(when(col("month") == col("cohort"), col("active_patients")))
    return active_counts.withColumn(
        "cohort_size", cohort_size.over(Window.partitionBy("cohort"))
    )


def build_cohort_retention(appointments: DataFrame) -> DataFrame:
    """Return the retention rate for each cohort and month with at least one active patient."""
    return (
        cohort_cells(appointments)
        .select(
            month_label("cohort").alias("cohort_month_str"),
            month_label("month").alias("activity_month_str"),
            (col("month") - col("cohort")).alias("period_number"),
            "cohort_size",
            "active_patients",
            percent_rate("active_patients", "cohort_size").alias("retention_rate"),
        )
        .orderBy("cohort_month_str", "period_number")
    )


def build_cohort_heatmap(appointments: DataFrame, periods: int = 12) -> DataFrame:
    """Return one row per cohort, with retention percentages for months 1 to ``periods`` in ``m1``, ``m2``, etc.

    Retention is 0 for months with no returning patients and null for months after the end of the log.
    """
    month_offsets = range(1, periods + 1)
    active_counts = {
        k: count_if(array_contains("active_months", col("cohort") + k))
        for k in (0, *month_offsets)
    }
    cohorts = (
        patient_cohorts(appointments)
        .groupBy("cohort")
        .agg(
            F.max("last_month").alias("last_month"),
            *(count.alias(f"m{k}") for k, count in active_counts.items()),
        )
        .withColumn(
            "months_seen",
            F.max("last_month").over(Window.partitionBy()) - col("cohort"),
        )
    )
    return (
        cohorts.where(col("m0") > 0)
        .select(
            month_label("cohort").alias("cohort_month_str"),
            col("m0").alias("cohort_size"),
            *(
                when(col("months_seen") >= k, safe_divide(f"m{k}", "m0") * 100).alias(
                    f"m{k}"
                )
                for k in month_offsets
            ),
        )
        .orderBy("cohort_month_str")
    )
