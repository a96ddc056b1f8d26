"""Monthly appointment forecasts per clinic, for staffing.

A single clinic's counts are too noisy to estimate seasonality, so the forecast is top-down: a network-wide
seasonal naive forecast is scaled by damped recent growth, then split by each clinic's recent share.
"""

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from clinicmart.functions.amounts import sum_or_zero
from clinicmart.functions.base import all_not_null
from clinicmart.functions.dates import month_label, date_to_month_index, to_month_index
from clinicmart.operators.joins import broadcast_if_small, collect_parameters
from clinicmart.runtime.scratch import checkpoint

GROWTH_MONTHS = 3
GROWTH_DAMPING = 0.85
SHARE_HALF_LIFE_MONTHS = 6


def forecast_demand(
    appointments: DataFrame, clinics: DataFrame, cutoff: date, horizon: int
) -> DataFrame:
    """Return ``forecast``, ``last_year`` and ``actual`` per catalogue clinic and month, from the cutoff month on."""
    origin = date_to_month_index(cutoff)
    monthly = checkpoint(
        appointments.where(all_not_null("appointment_day"))
        .groupBy("clinic_id", to_month_index("appointment_day").alias("month"))
        .agg(count("*").alias("booked"))
        .join(broadcast_if_small(clinics.select("clinic_id")), "clinic_id", "left_semi")
    )
    is_past = col("month") < origin
    totals = Counter(
        dict(
            sorted(
                collect_parameters(
                    monthly.where(is_past).groupBy("month").sum("booked"), "months"
                )
            )
        )
    )
    decay = 0.5 ** (1 / SHARE_HALF_LIFE_MONTHS)
    weighted_total = sum(
        booked * decay ** (origin - month) for month, booked in totals.items()
    )
    share = sum_or_zero(
        col("booked") * F.pow(decay, origin - col("month")), is_past
    ) / (weighted_total or 1)

    forecast_structs = (
        struct(
            month_label(lit(month)).alias("yearmonth"),
            sum_or_zero("booked", col("month") == month).alias("actual"),
            sum_or_zero("booked", col("month") == month - 12).alias("last_year"),
            F.round(share * _forecast_network_demand(totals, origin, month), 4).alias(
                "forecast"
            ),
        )
        for month in range(origin, origin + horizon)
    )
    per_clinic = (
        clinics.select("clinic_id")
        .join(monthly, "clinic_id", "left")
        .groupBy("clinic_id")
        .agg(array(*forecast_structs).alias("lines"))
    )
    return per_clinic.select("clinic_id", inline("lines"))


def _forecast_network_demand(totals: Counter[int], origin: int, month: int) -> float:
    """Forecast network-wide appointments for a month, falling back to the recent mean if history is insufficient."""
    recent_months = range(origin - GROWTH_MONTHS, origin)
    this_year, last_year = (
        sum(totals[m - lag] for m in recent_months) for lag in (0, 12)
    )
    if not totals[month - 12] or not all(totals[m - 12] for m in recent_months):
        return this_year / GROWTH_MONTHS
    return totals[month - 12] * (this_year / last_year) ** (
        GROWTH_DAMPING ** (month - origin + 1)
    )
