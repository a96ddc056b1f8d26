"""Estimate seasonal factors and growth from reported leads to replace the plan's assumptions."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    regr_sxx,
    regr_sxy,
)

from clinicmart.functions.amounts import safe_divide
from clinicmart.functions.base import all_not_null
from clinicmart.functions.dates import date_to_month_index, month_of_year, parse_month
from clinicmart.operators.joins import broadcast_if_small, join_lookup
from clinicmart.plans.marketing.results import deduplicate_reports


def reports_with_baseline(
    funnel: DataFrame,
    campaigns: DataFrame,
    channels: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Return the period's distinct reports for known channels, with a ``month`` index and positive ``base_leads``."""
    reports = (
        deduplicate_reports(funnel)
        .withColumn("month", parse_month("yearmonth"))
        .where(
            col("month").between(
                date_to_month_index(first_day), date_to_month_index(last_day)
            )
        )
        .join(broadcast_if_small(channels.select("channel")), "channel", "left_semi")
    )
    baselines = campaigns.where(col("base_leads") > 0).select(
        "campaign_id", "base_leads"
    )
    return join_lookup(reports, baselines, ["campaign_id"], funnel.columns, "inner")


def fit_seasonality(
    funnel: DataFrame,
    campaigns: DataFrame,
    channels: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Regress ``ln(leads / baseline)`` per channel on calendar-month intercepts and a single linear trend.

    With one intercept per calendar month, the trend is the pooled within-month slope, so the
    least-squares fit has a closed form. Seasonal factors are normalized to a mean of 1.
    """
    monthly_attainment = (
        reports_with_baseline(
            funnel.where(all_not_null("leads")),
            campaigns,
            channels,
            first_day,
            last_day,
        )
        .groupBy("channel", "month")
        .agg(safe_divide(F.sum("leads"), F.sum("base_leads")).alias("attainment"))
        .where(col("attainment") > 0)
    )
    elapsed_years = (col("month") - date_to_month_index(first_day)) / 12
    log_attainment = log("attainment")
    calendar_month_stats = monthly_attainment.groupBy(
        "channel", month_of_year("month").alias("month_num")
    ).agg(
        count("*").cast("int").alias("n_months"),
        avg(elapsed_years).alias("mean_years"),
        avg(log_attainment).alias("mean_level"),
        regr_sxy(log_attainment, elapsed_years).alias("sxy"),
        regr_sxx(log_attainment, elapsed_years).alias("sxx"),
    )
    channel_window = Window.partitionBy("channel")
    pooled_slope = safe_divide(
        F.sum("sxy").over(channel_window), F.sum("sxx").over(channel_window)
    )
    return (
        calendar_month_stats.withColumn("trend", coalesce(pooled_slope, lit(0.0)))
        .withColumn("season", exp(col("mean_level") - col("trend") * col("mean_years")))
        .select(
            "channel",
            "month_num",
            "n_months",
            (col("season") / avg("season").over(channel_window)).alias("season_factor"),
            exp("trend").alias("yearly_growth_factor"),
        )
    )
