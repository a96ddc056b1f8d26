"""Join the care plan stream to the visit stream.

Spark's stream-stream join compares all rows of a join key pairwise in a single task, so it stalls on a
hot key such as a shared account with many plans and visits. Instead, both streams are stored in monthly
partitions, and each batch is matched against the months in its join window using salted joins.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    lit,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from clinicmart.functions.base import all_not_null
from clinicmart.operators.joins import join_lookup, spread, filter_overlapping_period
from clinicmart.runtime.scratch import materialize
from clinicmart.sources.store import (
    StoreState,
    TableStore,
    month_partition,
    collect_months_in_range,
)
from clinicmart.streaming.sinks import start_updating

MATCHES = "plan_matches"
SEEN_PLANS_AND_VISITS = "plans_and_visits"
PLAN_WINDOW_DAYS = 90

_JOIN_KEYS = ["patient_id", "treatment_id"]


def start_plan_matches(
    care_plans: DataFrame,
    visits: DataFrame,
    store: TableStore,
    window_days: int = PLAN_WINDOW_DAYS,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a row for each visit and plan with the same patient and treatment, within ``window_days`` after plan start.

    Either side may arrive first, with no limit on lateness.
    """
    plan_events = care_plans.select(
        *_JOIN_KEYS, col("start_date").alias("day"), "plan_id"
    )
    visit_events = visits.select(
        *_JOIN_KEYS, col("visit_date").alias("day"), "visit_id"
    )
    events = plan_events.unionByName(visit_events, allowMissingColumns=True).where(
        all_not_null(*_JOIN_KEYS, "day")
    )
    return start_updating(
        events, store, partial(add_matches, window_days=window_days), interval
    )


def add_matches(
    state: StoreState, batch_df: DataFrame, window_days: int = PLAN_WINDOW_DAYS
) -> None:
    """Store the batch's previously unseen plans and visits, and append the resulting matches."""
    window_bounds = date_sub("day", window_days), date_add("day", window_days)
    events_in_window = filter_overlapping_period(
        state.read(
            SEEN_PLANS_AND_VISITS,
            collect_months_in_range(batch_df, *window_bounds),
            like=batch_df,
        ),
        *window_bounds,
        batch_df,
        "day"
    )
    candidate_events = join_lookup(
        events_in_window,
        batch_df.select(*_JOIN_KEYS).distinct(),
        _JOIN_KEYS,
        ["plan_id", "visit_id"],
        "inner",
    )
    events = materialize(
        candidate_events.withColumn("is_new", lit(False))
        .unionByName(batch_df.withColumn("is_new", lit(True)))
        .groupBy(*batch_df.columns)
        .agg(bool_and("is_new").alias("is_new"))
    )
    state.merge(
        SEEN_PLANS_AND_VISITS,
        events.where("is_new").drop("is_new"),
        month_partition("day"),
        DataFrame.unionByName,
    )
    state.append(MATCHES, _find_new_matches(events, window_days))


def _find_new_matches(events: DataFrame, window_days: int) -> DataFrame:
    """Return the matches in which the plan or the visit is new.

    Visits are first joined to nearby distinct start dates, whose cardinality is low regardless of the
    number of plans. Only matching dates are joined back to their plans, so no plan-visit pair is discarded.
    """
    plans = events.where(all_not_null("plan_id")).select(
        *_JOIN_KEYS,
        col("day").alias("start_date"),
        col("is_new").alias("plan_is_new"),
        "plan_id"
    )
    start_dates = plans.drop("plan_id").distinct()
    start_bucket, visit_bucket = (
        floor(unix_date(column) / (window_days + 1)) for column in ("start_date", "day")
    )
    bucketed_start_dates = start_dates.withColumn(
        "span", explode(array(start_bucket, start_bucket + 1))
    )
    visits = (
        events.where(all_not_null("visit_id"))
        .drop("plan_id")
        .withColumn("span", visit_bucket)
    )

    matched_dates = materialize(
        join_lookup(
            visits, bucketed_start_dates, [*_JOIN_KEYS, "span"], ["visit_id"], "inner"
        )
        .withColumn("days_since_start", datediff("day", "start_date"))
        .where(
            col("days_since_start").between(0, window_days)
            & (col("is_new") | col("plan_is_new"))
        )
        .transform(spread, "visit_id")
    )
    matches = join_lookup(
        matched_dates, plans, start_dates.columns, ["visit_id"], "inner"
    )
    return matches.select(
        "plan_id",
        "visit_id",
        "patient_id",
        col("day").alias("visit_date"),
        "days_since_start",
    )
