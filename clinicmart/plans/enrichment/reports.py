"""Data quality metrics for an enriched log.

These reports count an appointment as attended only if ``no_show`` is exactly ``No``. The marts are
more lenient, so a difference between the two show-up rates indicates malformed ``no_show`` values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by

from clinicmart.functions.amounts import safe_divide, sum_dollars
from clinicmart.functions.base import all_not_null
from clinicmart.functions.cleaning import nan_to_null
from clinicmart.operators.grouping import label_distribution
from clinicmart.schemas import ROW_ORDER
from clinicmart.sources.outputs import Tables

REPORTED_COLUMNS = (
    ROW_ORDER,
    "no_show",
    "is_first_visit",
    "revenue_usd",
    "booking_lead_days",
    "clinic_id",
    "clinic_tier",
    "treatment_category",
    "acquisition_channel",
)


def build_enrichment_reports(log: DataFrame) -> Tables:
    """Build all enrichment reports, keyed by name."""
    return {
        "enrichment_kpis": summarize_log(log),
        "attended_revenue_by_clinic": attended_revenue(log).orderBy("clinic_id"),
        "category_channel_mix": summarize_label_distribution(log).orderBy(
            "dimension", "sort_pos"
        ),
    }


def summarize_log(log: DataFrame) -> DataFrame:
    """Summarize row count, attendance, first visits, revenue and lead time in a single row."""
    revenue = sum_dollars(where=_is_attended())
    billed_count = count_if(_is_attended() & nan_to_null("revenue_usd").isNotNull())
    return log.agg(
        count("*").alias("appointments"),
        safe_divide(count_if(_is_attended()), count("*")).alias("show_up_rate"),
        safe_divide(count_if("is_first_visit"), count("is_first_visit")).alias(
            "first_visit_share"
        ),
        safe_divide(revenue, billed_count).alias("avg_attended_revenue"),
        revenue.alias("total_attended_revenue"),
        safe_divide(F.sum("booking_lead_days"), count("booking_lead_days")).alias(
            "avg_lead_days"
        ),
    )


def attended_revenue(log: DataFrame) -> DataFrame:
    """Sum attended revenue for each clinic with an attended visit, taking the tier from the clinic's first row."""
    # Pre-aggregate by tier so the full scan uses only numeric aggregates and remains a hash aggregation.
    tier_totals = (
        log.where(all_not_null("clinic_id"))
        .groupBy("clinic_id", "clinic_tier")
        .agg(
            F.min(ROW_ORDER).alias("first_row"),
            count_if(_is_attended()).alias("attended"),
            sum_dollars(where=_is_attended()).alias("revenue"),
        )
    )
    clinic_totals = tier_totals.groupBy("clinic_id").agg(
        min_by("clinic_tier", "first_row").alias("clinic_tier"),
        sum_dollars("revenue").alias("attended_revenue"),
        F.sum("attended").alias("attended"),
    )
    return clinic_totals.where(col("attended") > 0).drop("attended")


def summarize_label_distribution(log: DataFrame) -> DataFrame:
    """Return the distribution of appointments by treatment category and by acquisition channel."""
    return label_distribution(log, ["treatment_category", "acquisition_channel"])


def _is_attended() -> Column:
    return col("no_show") == "No"
