"""Summary reports for sanity-checking the marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from clinicmart.functions.amounts import (
    cents_to_dollars,
    safe_divide,
    sum_dollars,
    sum_or_zero,
)
from clinicmart.functions.base import all_not_null
from clinicmart.operators.columns import combine_single_row_tables
from clinicmart.operators.grouping import label_distribution, report_row_number
from clinicmart.operators.joins import collect_parameters
from clinicmart.runtime.literals import create_literal_table


def aggregate_by_tier(patients: DataFrame) -> DataFrame:
    """Count patients per value tier, including null, as ``n_rows``. The small result is collected eagerly."""
    tier_counts = patients.groupBy("ltv_tier").agg(count("*").alias("n_rows"))
    collected_rows = collect_parameters(tier_counts, "value tiers")
    return create_literal_table(
        patients.sparkSession, collected_rows, "ltv_tier string, n_rows bigint"
    ).coalesce(1)


def summarize_marts(
    fact: DataFrame, patients: DataFrame, funnel: DataFrame, summed: bool = False
) -> DataFrame:
    """Return a single row of KPIs: attendance, revenue, new patients, Champion-tier patients and month range.

    If ``summed`` is true, ``fact`` must be pre-aggregated by funnel cell and ``patients`` by value tier.
    """
    is_champion = col("ltv_tier") == "Champion"
    if summed:
        n_attended = F.sum("attended")
        n_new_patients = F.sum("new_patients")
        n_booked = n_attended + F.sum("no_shows")
        revenue = cents_to_dollars(sum_or_zero("attended_cents"))
        n_champions = sum_or_zero("n_rows", is_champion)
        n_patients = F.sum("n_rows")
    else:
        is_attended = col("no_show") == 0
        n_attended = count_if(is_attended)
        n_new_patients = F.sum("is_first_visit")
        n_booked = count("*")
        revenue = sum_dollars(where=is_attended)
        n_champions = count_if(is_champion)
        n_patients = count("*")
    return combine_single_row_tables(
        fact.agg(
            safe_divide(n_attended, n_booked).alias("show_up_rate"),
            revenue.alias("attended_revenue"),
            safe_divide(revenue, n_attended).alias("avg_revenue_per_visit"),
            safe_divide(n_new_patients, n_booked).alias("new_patient_mix"),
        ),
        patients.agg(
            n_champions.alias("champions"),
            safe_divide(n_champions, n_patients).alias("champion_share"),
        ),
        funnel.agg(
            F.min("yearmonth").alias("first_month"),
            F.max("yearmonth").alias("last_month"),
        ),
    )


def count_tiers(patients: DataFrame, summed: bool = False) -> DataFrame:
    """Count patients per value tier, largest tier first. Set ``summed`` if ``patients`` is pre-aggregated by tier."""
    return label_distribution(
        patients, ["ltv_tier"], "n_rows" if summed else None
    ).select(
        col("label").alias("ltv_tier"),
        col("n_rows").alias("patients"),
        "share_pct",
        "sort_pos",
    )


def rank_clinics_by_revenue(appointments: DataFrame, summed: bool = False) -> DataFrame:
    """Rank clinics by descending revenue from the log, the fact table or, if ``summed``, the funnel cell totals."""
    revenue = (
        cents_to_dollars(sum_or_zero("revenue_cents")) if summed else sum_dollars()
    )
    totals = (
        appointments.where(all_not_null("clinic_id"))
        .groupBy("clinic_id")
        .agg(revenue.alias("revenue"))
    )
    return totals.withColumn(
        "sort_pos", report_row_number(desc("revenue"), "clinic_id")
    )
