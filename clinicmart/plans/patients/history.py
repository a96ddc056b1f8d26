"""Sequence analysis of each patient's appointment history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from clinicmart.functions.base import all_not_null
from clinicmart.functions.cleaning import is_attended, nan_to_null
from clinicmart.functions.dates import days_between, epoch
from clinicmart.operators.ordering import (
    OrderedRows,
    lead_columns,
    group_sum,
    last_non_null,
    lag_columns,
    row_number,
)
from clinicmart.schemas import ROW_ORDER


def build_clinic_history(appointments: DataFrame) -> DataFrame:
    """Build an SCD Type 2 patient dimension with one row per run of consecutive appointments at the same clinic."""
    columns = ("patient_id", "clinic_id", "appointment_day")
    valid_appointments = appointments.where(all_not_null(*columns)).select(
        *columns, ROW_ORDER
    )
    run_starts = (
        OrderedRows.of(
            valid_appointments, ["patient_id"], ["appointment_day", ROW_ORDER]
        )
        .add(
            place=row_number(),
            n_rows=group_sum(lit(1)),
            before=lag_columns("clinic_id"),
        )
        .where(~col("clinic_id").eqNullSafe(col("before.clinic_id")))
        .add(version_no=row_number(), next_run=lead_columns("appointment_day", "place"))
    )
    return run_starts.rows().select(
        "patient_id",
        "version_no",
        "clinic_id",
        col("appointment_day").alias("valid_from"),
        col("next_run.appointment_day").alias("valid_to"),
        col("next_run").isNull().alias("is_current"),
        (coalesce("next_run.place", col("n_rows") + 1) - col("place")).alias(
            "appointments"
        ),
    )


def find_returns_after_no_shows(appointments: DataFrame) -> DataFrame:
    """Return every no-show with the patient's next attended appointment, if any.

    This as-of join is a single reverse-chronological pass that propagates the nearest attended row.
    No-shows sort first on timestamp ties, so a return visit is always strictly later.
    """
    valid_appointments = appointments.where(
        all_not_null("patient_id", "appointment_day")
    ).select(
        "patient_id",
        (epoch() - col("appointment_day")).alias("latest_first"),
        is_attended().alias("attended"),
        (-col(ROW_ORDER)).alias("last_row_first"),
        coalesce(nan_to_null("revenue_usd"), lit(0.0)).alias("revenue"),
    )
    row_order = -col("last_row_first")
    appointment_time = epoch() - col("latest_first")
    visit = when(
        col("attended"),
        struct(row_order.alias("row"), appointment_time.alias("time"), "revenue"),
    )
    reverse_ordered = OrderedRows.of(
        valid_appointments,
        ["patient_id"],
        ["latest_first", "attended", "last_row_first"],
    )
    no_shows = (
        reverse_ordered.add(next_visit=last_non_null(visit))
        .rows()
        .where(~col("attended"))
    )
    return no_shows.select(
        row_order.alias(ROW_ORDER),
        "patient_id",
        col("next_visit.row").alias("return_row_ord"),
        days_between(appointment_time, col("next_visit.time")).alias("days_to_return"),
        col("next_visit.revenue").alias("return_revenue"),
    )
