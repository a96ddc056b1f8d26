"""The appointment fact table. Built with row-level transformations, so it needs no shuffle and supports streaming."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from clinicmart.functions.bands import age_band, lead_time_bucket
from clinicmart.functions.cleaning import to_flag, clamp, is_no_show, nan_to_null
from clinicmart.functions.dates import calendar_parts
from clinicmart.operators.columns import add_missing_columns
from clinicmart.operators.joins import broadcast_if_small

# Excluded from the fact table because they contain PII or duplicate dimension attributes.
IDENTITY_COLUMNS = ("clinic_name", "first_name", "last_name", "email", "neighbourhood")
RENT = "monthly_rent_usd"


def build_fact_appointments(appointments: DataFrame, clinics: DataFrame) -> DataFrame:
    """Clean each appointment row and add calendar columns, bands and rent. Unknown columns pass through."""
    return attach_rent(clean_appointments(appointments), clinics)


def clean_appointments(appointments: DataFrame) -> DataFrame:
    """Build the fact table except for the rent column, which requires the clinic catalog."""
    cleaned_columns = {
        "age": clamp("age", low=0),
        "revenue_usd": coalesce(nan_to_null("revenue_usd"), lit(0.0)),
        "is_first_visit": to_flag("is_first_visit"),
        "satisfaction_score": nan_to_null("satisfaction_score"),
        "booking_lead_days": coalesce("booking_lead_days", lit(0)),
    }
    derived_columns = {
        "no_show": to_flag(is_no_show("_answer")),
        **{
            f"appt_{name}": part
            for name, part in calendar_parts("appointment_day").items()
        },
        "lead_time_bucket": lead_time_bucket(),
        "age_band": age_band(),
    }
    return (
        drop_identity_columns(appointments)
        .withColumnRenamed("no_show", "_answer")
        .withColumns(cleaned_columns | derived_columns)
        .drop("_answer")
    )


def drop_identity_columns(appointments: DataFrame) -> DataFrame:
    """Drop any of the ``IDENTITY_COLUMNS`` that are present."""
    return appointments.drop(*IDENTITY_COLUMNS)


def attach_rent(df: DataFrame, clinics: DataFrame) -> DataFrame:
    """Add each clinic's monthly rent. If the catalog has no rent column, warn and fill with nulls.

    If both inputs have a rent column, keep the one in ``df`` and add the catalog's as ``monthly_rent_usd_clinic``.
    """
    if RENT not in clinics.columns:
        return add_missing_columns(df.drop(RENT), {RENT: "int"}, "clinics")
    rent_column = f"{RENT}_clinic" if RENT in df.columns else RENT
    rents = clinics.select(
        col("clinic_id").alias("_clinic_id"), col(RENT).alias(rent_column)
    )
    return df.join(
        broadcast_if_small(rents), col("clinic_id") == col("_clinic_id"), "left"
    ).drop("_clinic_id")
