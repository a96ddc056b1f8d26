"""Marketing funnel projections, reporting coverage and plan-versus-actual comparison."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    element_at,
    explode,
    greatest,
    lit,
    when,
)

from clinicmart.functions.amounts import (
    safe_divide,
    round_half_even,
    sum_dollars,
    sum_or_zero,
)
from clinicmart.functions.base import (
    all_not_null,
    first_match,
    literal_array,
    number_range,
)
from clinicmart.functions.dates import (
    month_label,
    to_month_index,
    month_of_year,
    months_in_period,
)
from clinicmart.operators.joins import cross_join_parameters, spread
from clinicmart.plans.marketing.results import STAGES, deduplicate_reports

# Demand multipliers for January to December, relative to a baseline month, and the linear annual growth rate.
SEASON_FACTORS = (
    0.75,
    0.80,
    0.95,
    1.10,
    1.15,
    1.05,
    0.90,
    0.88,
    1.00,
    1.10,
    1.20,
    1.25,
)
YEARLY_GROWTH = 0.18


def explode_campaign_months(campaigns: DataFrame, horizon: date) -> DataFrame:
    """Return one row per campaign and active ``month`` index. Open-ended campaigns run through ``horizon``."""
    months = number_range(
        to_month_index("start_date"), to_month_index(coalesce("end_date", lit(horizon)))
    )
    return campaigns.withColumn("month", explode(months))


def plan_funnel(
    campaigns: DataFrame,
    channels: DataFrame,
    horizon: date,
    season_factors: Sequence[float] = SEASON_FACTORS,
    yearly_growth: float = YEARLY_GROWTH,
) -> DataFrame:
    """Project leads, consultations, new patients and spend per campaign, month and channel.

    Each stage is truncated to an integer before the next is derived from it. Each campaign expands to
    hundreds of rows, so campaigns are repartitioned across all cores first; the output is not shuffled.
    """
    months = explode_campaign_months(
        spread(campaigns.where(all_not_null("base_leads")), "campaign_id"), horizon
    ).select(
        "campaign_id",
        "clinic_id",
        "base_leads",
        month_label("month").alias("yearmonth"),
        element_at(
            literal_array(season_factors, "double"), month_of_year("month")
        ).alias("season"),
        (
            1 + yearly_growth * ((col("month") - to_month_index("start_date")) / 12)
        ).alias("growth"),
    )
    assumptions = channels.select(
        "channel", "lead_share", "consult_rate", "close_rate", "cost_per_lead"
    )
    return (
        cross_join_parameters(months, assumptions, "channels")
        .withColumn(
            "leads",
            _to_non_negative_count(
                col("base_leads") * col("lead_share") * col("season") * col("growth")
            ),
        )
        .withColumn(
            "consultations", _to_non_negative_count(col("leads") * col("consult_rate"))
        )
        .withColumn(
            "new_patients",
            _to_non_negative_count(col("consultations") * col("close_rate")),
        )
        .withColumn(
            "ad_spend_usd",
            greatest(lit(0.0), round_half_even(col("leads") * col("cost_per_lead"), 2)),
        )
        .select(
            "campaign_id", "yearmonth", "channel", "clinic_id", *STAGES, "ad_spend_usd"
        )
    )


def build_reporting_grid(
    clinics: DataFrame,
    channels: DataFrame,
    funnel: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Return reported totals for every combination of month, clinic and channel to expose reporting gaps."""
    join_keys = ["yearmonth", "clinic_id", "channel"]
    reported_totals = (
        deduplicate_reports(funnel)
        .groupBy(*join_keys)
        .agg(
            count("*").alias("reports"),
            F.sum("leads").alias("leads"),
            sum_dollars("ad_spend_usd").alias("ad_spend_usd"),
        )
    )
    grid = (
        cross_join_parameters(
            clinics.select("clinic_id"), channels.select("channel"), "channels"
        )
        .withColumn("month", explode(months_in_period(first_day, last_day)))
        .withColumn("yearmonth", month_label("month"))
    )
    running_window = Window.partitionBy("clinic_id", "channel").orderBy("month")
    last_reported_month = F.max(when(col("reports") > 0, col("month"))).over(
        running_window
    )
    return (
        grid.join(reported_totals, join_keys, "left")
        .fillna(0)
        .withColumn("months_since_report", col("month") - last_reported_month)
        .drop("month")
    )


def compare_with_plan(plan: DataFrame, funnel: DataFrame) -> DataFrame:
    """Compare planned and actual leads and spend per campaign and month, keeping unmatched rows from both sides."""
    join_keys = ["campaign_id", "yearmonth"]

    def aggregate_totals(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy(*join_keys).agg(
            sum_or_zero("leads").alias(f"{prefix}_leads"),
            sum_dollars("ad_spend_usd").alias(f"{prefix}_spend"),
        )

    joined = aggregate_totals(plan, "planned").join(
        aggregate_totals(
            deduplicate_reports(funnel).where(all_not_null(*join_keys)), "actual"
        ),
        join_keys,
        "full",
    )
    coverage = first_match(
        [
            (~all_not_null("actual_leads"), "plan_only"),
            (~all_not_null("planned_leads"), "actual_only"),
        ],
        "both",
    )
    return joined.select(
        *join_keys,
        coverage.alias("coverage"),
        *joined.drop(*join_keys).columns,
        safe_divide("actual_leads", "planned_leads").alias("lead_attainment"),
    )


def _to_non_negative_count(estimate: Column) -> Column:
    return greatest(estimate.try_cast("bigint"), lit(0))
