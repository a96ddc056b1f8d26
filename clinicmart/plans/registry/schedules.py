"""Care plan schedule expansion and adherence metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    unix_date,
    when,
)

from clinicmart.functions.amounts import safe_divide
from clinicmart.functions.base import all_not_null
from clinicmart.operators.joins import join_lookup
from clinicmart.runtime.scratch import materialize

SPAN_DAYS = 180

_VISITS_PER_CHUNK = 64


def expand_planned_visits(care_plans: DataFrame, end_date: date) -> DataFrame:
    """Expand care plans into one row per planned visit. The first is on the start date and is always included.

    Each later visit is offset from the previous one by the next gap. A plan is truncated at the first null gap or
    later visit past ``end_date``, even if a negative gap would bring it back in range. No shuffle is required.
    """
    plan_columns = ["plan_id", "patient_id", "treatment_id", "start_date"]
    plans = care_plans.where(all_not_null("start_date")).select(
        *plan_columns, array_prepend(_gaps_until(end_date), 0).alias("gaps")
    )

    # Compute cumulative sums in chunks to avoid re-summing all preceding gaps for each visit of a long plan.
    chunk_start = col("first")
    chunk_starts = sequence(lit(0), size("gaps") - 1, lit(_VISITS_PER_CHUNK))
    chunks = plans.withColumn("first", explode(chunk_starts)).withColumns(
        {
            "days_before": _sum_days(F.slice("gaps", 1, chunk_start)),
            "gaps": F.slice("gaps", chunk_start + 1, _VISITS_PER_CHUNK),
        }
    )
    offsets = transform(
        "gaps",
        lambda _, index: col("days_before") + _sum_days(F.slice("gaps", 1, index + 1)),
    )
    return chunks.select(
        *plan_columns, "first", posexplode(offsets).alias("place", "offset")
    ).select(
        "plan_id",
        (chunk_start + col("place") + 1).alias("visit_no"),
        "patient_id",
        "treatment_id",
        date_add("start_date", col("offset").try_cast("int")).alias("planned_date"),
        (chunk_start + col("place") == 0).alias("is_first_visit"),
    )


def compute_plan_adherence(
    care_plans: DataFrame, visits: DataFrame, end_date: date, tolerance_days: int = 7
) -> DataFrame:
    """Compute due visits, attended visits and adherence for each plan that starts on or before ``end_date``.

    A due visit counts as attended if the patient had the treatment within ``tolerance_days`` before or after it.
    To avoid a range join, visit dates are collected per patient, treatment and time bucket, with each bucket
    padded by the tolerance on both sides. Each due visit is then checked against a single small array.
    """
    join_keys = ["patient_id", "treatment_id", "span"]
    visit_day = unix_date("visit_date")
    buckets = sequence(
        floor((visit_day - tolerance_days) / SPAN_DAYS),
        floor((visit_day + tolerance_days) / SPAN_DAYS),
    )
    visit_days = (
        visits.where(all_not_null("patient_id", "treatment_id", "visit_date"))
        .withColumn("span", explode(buckets))
        .groupBy(*join_keys)
        .agg(collect_set(visit_day).alias("visit_days"))
    )

    due_day = unix_date("planned_date")
    due_visits = expand_planned_visits(
        care_plans.where(col("start_date") <= end_date), end_date
    )
    due_visits = materialize(due_visits.withColumn("span", floor(due_day / SPAN_DAYS)))
    days_in_tolerance = sequence(due_day - tolerance_days, due_day + tolerance_days)
    is_attended = arrays_overlap("visit_days", days_in_tolerance).eqNullSafe(True)
    return (
        join_lookup(due_visits, visit_days, join_keys, ["plan_id", "visit_no"])
        .groupBy("plan_id")
        .agg(
            count("*").alias("due_visits"),
            count_if(is_attended).alias("kept_visits"),
            safe_divide(count_if(is_attended), count("*")).alias("adherence"),
            F.min(when(~is_attended, col("planned_date"))).alias("first_missed_date"),
        )
    )


def _gaps_until(end_date: date) -> Column:
    """Return a plan's gaps before the first one that is null or puts a visit past ``end_date``.

    From that gap on, the running offset stays null, so no later gap is counted.
    """
    gaps = coalesce("gap_days", array().cast("array<int>"))

    def accumulate_gap(acc: Column, gap: Column) -> Column:
        offset = acc["offset"] + gap
        in_range = (offset <= datediff(lit(end_date), "start_date")).eqNullSafe(True)
        return struct(
            when(in_range, offset).alias("offset"),
            (acc["taken"] + in_range.cast("int")).alias("taken"),
        )

    initial_state = struct(lit(0), lit(0)).cast("struct<offset bigint, taken int>")
    return F.slice(gaps, 1, aggregate(gaps, initial_state, accumulate_gap)["taken"])


def _sum_days(gaps: Column) -> Column:
    return aggregate(gaps, lit(0).cast("bigint"), lambda total, gap: total + gap)
