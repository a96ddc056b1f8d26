"""Patient lifetime value (LTV): revenue ranking, cohort curves and tier migration."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    when,
)

from clinicmart.functions.amounts import (
    cents,
    cents_to_dollars,
    safe_divide,
    sum_dollars,
)
from clinicmart.functions.base import all_not_null, number_range
from clinicmart.functions.dates import (
    start_of_day,
    month_label,
    date_to_month_index,
    to_month_index,
)
from clinicmart.operators.ordering import (
    OrderedRows,
    group_sum,
    row_number,
    running_sum,
)
from clinicmart.plans.marts.rfm import fit_scorer, rfm_totals
from clinicmart.plans.registry.visits import distinct_visits
from clinicmart.runtime.scratch import materialize


def rank_by_revenue(visits: DataFrame) -> DataFrame:
    """Rank patients by descending lifetime revenue, with cumulative revenue and cumulative share."""
    deduplicated = distinct_visits(
        visits.where(all_not_null("patient_id")), "patient_id", "revenue_usd"
    )
    totals = materialize(
        deduplicated.groupBy("patient_id").agg(F.sum(cents()).alias("cents"))
    )
    ordered = OrderedRows.of(
        totals.withColumn("highest_first", -col("cents")),
        [],
        ["highest_first", "patient_id"],
    )
    ranked = ordered.add(
        revenue_rank=row_number(), so_far=running_sum("cents"), total=group_sum("cents")
    )
    return ranked.rows().select(
        "patient_id",
        cents_to_dollars("cents").alias("revenue"),
        "revenue_rank",
        cents_to_dollars("so_far").alias("cumulative_revenue"),
        safe_divide("so_far", "total").alias("cumulative_share"),
    )


def compute_ltv_curves(
    patients: DataFrame, visits: DataFrame, horizon: date
) -> DataFrame:
    """Compute monthly cumulative revenue per registered patient, by cohort month and channel, up to ``horizon``."""
    cohort_keys = ["cohort", "acquisition_channel"]
    cohort_members = patients.where(
        all_not_null("first_visit_date", "acquisition_channel")
    ).select(
        "patient_id",
        to_month_index("first_visit_date").alias("cohort"),
        "acquisition_channel",
    )
    dated = visits.where(all_not_null("patient_id", "visit_date")).withColumn(
        "month", to_month_index("visit_date")
    )
    # Pre-aggregate to one row per patient and month so that shared accounts do not skew the join.
    patient_months = (
        distinct_visits(dated, "patient_id", "month", "revenue_usd")
        .groupBy("patient_id", "month")
        .agg(F.sum(cents()).alias("cents"))
    )
    activity = (
        patient_months.join(cohort_members, "patient_id")
        .groupBy(*cohort_keys, "month")
        .agg(count("*").alias("active_patients"), F.sum("cents").alias("cents"))
    )
    month_spine = (
        cohort_members.groupBy(*cohort_keys)
        .agg(count("*").alias("cohort_size"))
        .withColumn(
            "month", explode(number_range(col("cohort"), date_to_month_index(horizon)))
        )
    )
    cumulative_revenue = cents_to_dollars(
        F.sum("cents").over(Window.partitionBy(*cohort_keys).orderBy("month"))
    )
    return (
        month_spine.join(activity, [*cohort_keys, "month"], "left")
        .fillna(0)
        .select(
            month_label("cohort").alias("cohort_month"),
            "acquisition_channel",
            (col("month") - col("cohort")).alias("period_number"),
            "cohort_size",
            "active_patients",
            cents_to_dollars("cents").alias("revenue"),
            cumulative_revenue.alias("cumulative_revenue"),
            safe_divide(cumulative_revenue, "cohort_size").alias("value_per_patient"),
        )
    )


def tier_migration(appointments: DataFrame, since: date) -> DataFrame:
    """Count patient transitions between LTV tiers since a date, with each group's revenue over that period.

    Patients are scored on the log before ``since`` and on the full log, each against that period's
    quartiles. Both sets of totals are aggregated into the same row in one pass, which avoids a join.
    """
    is_before = col("appointment_day") < start_of_day(since)
    totals = materialize(
        appointments.where(all_not_null("appointment_day"))
        .groupBy("patient_id")
        .agg(
            when(bool_or(is_before), struct(*rfm_totals(is_before))).alias("before"),
            struct(*rfm_totals()).alias("overall"),
            sum_dollars(where=~is_before).alias("revenue_since"),
        )
    )
    patients = totals.where(all_not_null("patient_id"))
    for period, tier_column in (("before", "from_tier"), ("overall", "to_tier")):
        scorer = fit_scorer(totals.select("patient_id", f"{period}.*"))
        scored = scorer(patients.select("*", f"{period}.*"))
        patients = scored.select(
            *patients.columns, coalesce("ltv_tier", lit("New")).alias(tier_column)
        )

    transitions = patients.groupBy("from_tier", "to_tier").agg(
        count("*").alias("patients"),
        sum_dollars("revenue_since").alias("revenue_since"),
    )
    share = safe_divide(
        "patients", F.sum("patients").over(Window.partitionBy("from_tier"))
    )
    return transitions.select(
        "from_tier",
        "to_tier",
        "patients",
        share.alias("share_of_from"),
        "revenue_since",
    )
