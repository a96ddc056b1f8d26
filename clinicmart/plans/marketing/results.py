"""Marketing performance metrics based on agency reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, datediff, explode

from clinicmart.functions.amounts import safe_divide, sum_dollars, sum_or_zero
from clinicmart.functions.base import all_not_null
from clinicmart.functions.dates import (
    month_label,
    to_month_index,
    months_in_period,
    parse_month,
)
from clinicmart.operators.columns import replace_nans_with_nulls
from clinicmart.operators.grouping import aggregate_with_subtotals
from clinicmart.operators.joins import join_lookup
from clinicmart.plans.registry.visits import distinct_visits

STAGES = ("leads", "consultations", "new_patients")
FIRST_YEAR_DAYS = 365


def deduplicate_reports(funnel: DataFrame) -> DataFrame:
    """Replace NaNs with nulls and drop exact duplicate reports."""
    return replace_nans_with_nulls(funnel).distinct()


def conversion_rates(funnel: DataFrame) -> DataFrame:
    """Compute conversion rates and cost per new patient as ratios of sums, by clinic, channel, both and overall."""
    totals = aggregate_with_subtotals(
        deduplicate_reports(funnel).where(all_not_null("clinic_id", "channel")),
        {"clinic_id": "clinic", "channel": "channel"},
        **{stage: sum_or_zero(stage) for stage in STAGES},
        ad_spend_usd=sum_dollars("ad_spend_usd"),
    )
    return totals.withColumns(
        {
            "consult_rate": safe_divide("consultations", "leads"),
            "close_rate": safe_divide("new_patients", "consultations"),
            "cost_per_new_patient": safe_divide("ad_spend_usd", "new_patients"),
        }
    )


def compute_payback(
    channels: DataFrame,
    funnel: DataFrame,
    patients: DataFrame,
    visits: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Return ad spend, acquired patients and their first-year revenue per channel and month."""
    join_keys = ["channel", "month"]
    spend = (
        deduplicate_reports(funnel)
        .groupBy("channel", "yearmonth")
        .agg(sum_dollars("ad_spend_usd").alias("ad_spend_usd"))
        .select("channel", parse_month("yearmonth").alias("month"), "ad_spend_usd")
    )
    registered_patients = patients.where(
        all_not_null("acquisition_channel", "first_visit_date")
    ).select(
        "patient_id",
        "first_visit_date",
        col("acquisition_channel").alias("channel"),
        to_month_index("first_visit_date").alias("month"),
    )
    acquisitions = registered_patients.groupBy(*join_keys).agg(
        count("*").alias("acquired_patients")
    )
    unique_visits = distinct_visits(
        visits.where(all_not_null("patient_id", "visit_date")),
        "patient_id",
        "visit_date",
        "revenue_usd",
    )
    revenue = (
        join_lookup(
            unique_visits, registered_patients, ["patient_id"], ["visit_id"], "inner"
        )
        .where(
            datediff("visit_date", "first_visit_date").between(0, FIRST_YEAR_DAYS - 1)
        )
        .groupBy(*join_keys)
        .agg(sum_dollars().alias("first_year_revenue"))
    )

    grid = channels.select(
        "channel", explode(months_in_period(first_day, last_day)).alias("month")
    )
    totals = (
        grid.join(spend, join_keys, "left")
        .join(acquisitions, join_keys, "left")
        .join(revenue, join_keys, "left")
        .fillna(0)
    )
    return totals.select(
        "channel",
        month_label("month").alias("yearmonth"),
        "ad_spend_usd",
        "acquired_patients",
        "first_year_revenue",
        safe_divide("ad_spend_usd", "acquired_patients").alias("cost_per_patient"),
        safe_divide("first_year_revenue", "ad_spend_usd").alias("return_on_spend"),
    )
