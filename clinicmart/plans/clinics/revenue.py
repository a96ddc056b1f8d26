"""Clinic revenue: rent coverage, period-over-period comparisons and top treatments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    format_string,
    quarter,
    row_number,
    trunc,
    year,
)

from clinicmart.functions.amounts import (
    cents,
    cents_to_dollars,
    safe_divide,
    sum_dollars,
)
from clinicmart.functions.base import all_not_null
from clinicmart.functions.dates import month_label, to_month_index, month_index_to_year
from clinicmart.operators.joins import cross_join_parameters
from clinicmart.plans.registry.visits import distinct_visits
from clinicmart.runtime.scratch import checkpoint


def rent_coverage(appointments: DataFrame, clinics: DataFrame) -> DataFrame:
    """Compute revenue per dollar of rent and per chair for every clinic in ``clinics`` and every month in the log."""
    monthly = checkpoint(
        appointments.where(all_not_null("appointment_day"))
        .groupBy("clinic_id", to_month_index("appointment_day").alias("month"))
        .agg(sum_dollars().alias("revenue"))
    )
    clinic_dim = clinics.select("clinic_id", "monthly_rent_usd", "capacity_chairs")
    return (
        cross_join_parameters(clinic_dim, monthly.select("month").distinct(), "months")
        .join(monthly, ["clinic_id", "month"], "left")
        .fillna(0, ["revenue"])
        .select(
            "clinic_id",
            month_label("month").alias("yearmonth"),
            "revenue",
            "monthly_rent_usd",
            safe_divide("revenue", "monthly_rent_usd").alias("revenue_to_rent"),
            safe_divide("revenue", "capacity_chairs").alias("revenue_per_chair"),
        )
    )


def compare_monthly_revenue(appointments: DataFrame) -> DataFrame:
    """Compute monthly revenue per clinic and category, with prior-month, prior-year and year-to-date figures.

    Prior periods are looked up by calendar offset, so a month with no rows yields null instead of being skipped.
    """
    series_keys = ["clinic_id", "treatment_category"]
    monthly = (
        appointments.where(all_not_null(*series_keys, "appointment_day"))
        .groupBy(*series_keys, to_month_index("appointment_day").alias("month"))
        .agg(F.sum(cents()).alias("cents"))
    )

    def lag_revenue(months: int) -> Column:
        return cents_to_dollars(
            F.sum("cents").over(
                Window.partitionBy(*series_keys)
                .orderBy("month")
                .rangeBetween(-months, -months)
            )
        )

    ytd_window = Window.partitionBy(*series_keys, month_index_to_year("month")).orderBy(
        "month"
    )
    return monthly.select(
        *series_keys,
        month_label("month").alias("yearmonth"),
        cents_to_dollars("cents").alias("revenue"),
        lag_revenue(1).alias("prior_month_revenue"),
        lag_revenue(12).alias("prior_year_revenue"),
        cents_to_dollars(F.sum("cents").over(ytd_window)).alias("ytd_revenue"),
    ).withColumn("yoy_ratio", safe_divide("revenue", "prior_year_revenue"))


def rank_top_treatments(visits: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` treatments by revenue per clinic and quarter, with their share of the quarter's revenue."""
    valid_visits = visits.where(all_not_null("clinic_id", "treatment_id", "visit_date"))
    valid_visits = valid_visits.withColumn("quarter", trunc("visit_date", "quarter"))
    totals = (
        distinct_visits(
            valid_visits,
            "clinic_id",
            "quarter",
            "treatment_id",
            "revenue_usd",
            "satisfaction",
        )
        .groupBy("clinic_id", "quarter", "treatment_id")
        .agg(
            count("*").alias("visits"),
            F.sum(cents()).alias("cents"),
            avg("satisfaction").alias("avg_satisfaction"),
        )
    )
    quarter_window = Window.partitionBy("clinic_id", "quarter")
    return totals.select(
        "clinic_id",
        format_string("%d-Q%d", year("quarter"), quarter("quarter")).alias(
            "year_quarter"
        ),
        row_number()
        .over(quarter_window.orderBy(desc("cents"), "treatment_id"))
        .alias("sort_pos"),
        "treatment_id",
        "visits",
        cents_to_dollars("cents").alias("revenue"),
        "avg_satisfaction",
        safe_divide("cents", F.sum("cents").over(quarter_window)).alias(
            "revenue_share"
        ),
    ).where(col("sort_pos") <= top_n)
