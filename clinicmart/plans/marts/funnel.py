"""The monthly funnel: leads, new patients, attendance and revenue per clinic and channel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if

from clinicmart.functions.amounts import (
    cents,
    mean_positive_dollars,
    percent_rate,
    round_half_even,
    sum_dollars,
    sum_or_zero,
)
from clinicmart.functions.base import all_not_null
from clinicmart.functions.cleaning import is_attended, is_no_show
from clinicmart.functions.dates import calendar_parts, to_month_index, month_start

FUNNEL_LABELS = ("clinic_id", "clinic_tier", "acquisition_channel")
_MONTH_PARTS = ("yearmonth", "year", "month_num", "month_name", "quarter")
_MEASURES = (
    "total_leads",
    "new_patients",
    "attended",
    "no_shows",
    "total_revenue",
    "avg_revenue",
)


def has_funnel_keys() -> Column:
    """Return a predicate that is true when all of the funnel's grouping keys are non-null."""
    return all_not_null("appointment_day", *FUNNEL_LABELS)


def aggregate_by_cell(appointments: DataFrame) -> DataFrame:
    """Aggregate by month, clinic, tier and channel. Null keys are kept, so the totals reconcile with the log."""
    return appointments.groupBy(
        to_month_index("appointment_day").alias("month"), *FUNNEL_LABELS
    ).agg(
        count("appointment_id").alias("total_leads"),
        count_if("is_first_visit").alias("new_patients"),
        count_if(is_attended()).alias("attended"),
        count_if(is_no_show()).alias("no_shows"),
        sum_dollars().alias("total_revenue"),
        round_half_even(mean_positive_dollars(), 2).alias("avg_revenue"),
        sum_or_zero(cents()).alias("revenue_cents"),
        sum_or_zero(cents(), is_attended()).alias("attended_cents"),
    )


def build_monthly_funnel(
    appointments: DataFrame, cell_totals: DataFrame | None = None
) -> DataFrame:
    """Build the funnel with one row per observed month, clinic, tier and channel.

    Leads count only rows with an appointment ID, whereas attendance considers all rows, so rates can
    exceed 100%. Calendar columns are derived after grouping to reduce shuffle size.
    Pass the result of :func:`aggregate_by_cell` as ``cell_totals`` to avoid rescanning the log.
    """
    if cell_totals is None:
        cell_totals = aggregate_by_cell(appointments.where(has_funnel_keys()))
    else:
        cell_totals = cell_totals.where(all_not_null("month", *FUNNEL_LABELS))
    calendar_columns = calendar_parts(month_start("month"))
    return cell_totals.select(
        *(calendar_columns[name].alias(name) for name in _MONTH_PARTS),
        *FUNNEL_LABELS,
        *_MEASURES,
        percent_rate("attended", "total_leads").alias("show_up_rate_pct"),
        percent_rate("new_patients", "total_leads").alias("new_patient_rate_pct"),
    ).orderBy("yearmonth", "clinic_id", "acquisition_channel", "clinic_tier")
