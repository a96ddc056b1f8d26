"""The patient and clinic dimensions. The treatment catalog is used unchanged as the treatment dimension."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, size

from clinicmart.functions.amounts import (
    to_fixed_point,
    mean_positive_dollars,
    safe_divide,
    round_half_even,
)
from clinicmart.functions.bands import priority_sort_key
from clinicmart.functions.dates import (
    to_calendar_date,
    elapsed_days,
    parse_time,
    years_between,
)
from clinicmart.functions.text import capitalize
from clinicmart.operators.columns import add_missing_columns
from clinicmart.operators.grouping import first_non_null, report_row_number
from clinicmart.plans.marts.rfm import METRICS, SCORES, rfm_totals, score_patients

PATIENT_ATTRIBUTES = (
    "first_name",
    "last_name",
    "email",
    "gender",
    "age",
    "clinic_id",
    "acquisition_channel",
)
OPTIONAL_CLINIC_COLUMNS = {
    "opened_date": "string",
    "capacity_chairs": "int",
    "monthly_rent_usd": "int",
}
CLINIC_COLUMNS = (
    "clinic_id",
    "clinic_name",
    "city",
    "state",
    "tier",
    "monthly_rent_usd",
    "capacity_chairs",
    "opened_date",
)
TIER_ORDER = ("premium", "standard")
SCORE_SCALE = 10**6


def scaled_satisfaction() -> Column:
    """Return the satisfaction score as a fixed-point value in millionths, so that sums are exact."""
    return to_fixed_point("satisfaction_score", SCORE_SCALE)


def build_dim_patients(appointments: DataFrame) -> DataFrame:
    """Build one row per patient with first non-null attributes, visit and spend totals, RFM scores and value tier.

    The log is scanned once and shuffled once. All aggregates support map-side partial aggregation, so a
    hot key such as a shared account shuffles one row per input partition, with only distinct categories.
    """
    mean_score = safe_divide(
        F.sum(scaled_satisfaction()) / SCORE_SCALE, count(scaled_satisfaction())
    )
    totals = appointments.groupBy("patient_id").agg(
        *(first_non_null(name).alias(name) for name in PATIENT_ATTRIBUTES),
        *rfm_totals(),
        F.min("appointment_day").alias("first_appointment"),
        count("appointment_id").alias("total_appointments"),
        round_half_even(mean_positive_dollars(), 2).alias("avg_spend_per_visit"),
        round_half_even(mean_score, 2).alias("avg_satisfaction"),
        size(collect_set("treatment_category"))
        .cast("bigint")
        .alias("treatment_diversity"),
    )
    return score_patients(totals).select(
        "patient_id",
        *PATIENT_ATTRIBUTES,
        to_calendar_date("first_appointment").alias("first_visit_date"),
        to_calendar_date("last_appointment").alias("last_visit_date"),
        "total_appointments",
        col("frequency").alias("attended_visits"),
        col("monetary").alias("lifetime_revenue"),
        "avg_spend_per_visit",
        "avg_satisfaction",
        "treatment_diversity",
        *METRICS,
        elapsed_days("first_appointment", "last_appointment").alias("tenure_days"),
        *SCORES,
    )


def build_dim_clinics(clinics: DataFrame, as_of: date | None = None) -> DataFrame:
    """Add years open at ``as_of`` (default: today) and a tier label to the catalog, sorting premium clinics first."""
    clinics = add_missing_columns(clinics, OPTIONAL_CLINIC_COLUMNS, "clinics")
    ordered_columns = sorted(
        clinics.columns, key=lambda name: (*CLINIC_COLUMNS, name).index(name)
    )
    derived_columns = {
        "years_open": years_between("opened_date", lit(as_of or date.today())),
        "tier_label": capitalize("tier"),
        "sort_pos": report_row_number(
            priority_sort_key("tier", TIER_ORDER), "clinic_id"
        ),
    }
    return (
        clinics.select(*ordered_columns)
        .withColumn(
            "opened_date",
            to_calendar_date(parse_time(col("opened_date").cast("string"))),
        )
        .withColumns(derived_columns)
        .orderBy("sort_pos")
    )
