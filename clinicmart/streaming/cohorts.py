"""Incrementally maintain a cohort table from the visit stream. A patient's cohort is the month of their earliest visit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    col,
    collect_set,
    explode,
    min_by,
    size,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from clinicmart.functions.base import all_not_null
from clinicmart.functions.dates import month_label, to_month_index
from clinicmart.runtime.scratch import materialize
from clinicmart.sources.store import StoreState, TableStore, collect_partition_names
from clinicmart.streaming.sinks import start_updating

CELLS = "cohort_cells"
PATIENT_MONTHS = "patient_months"


def start_cohort_activity(
    visits: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates the stored cohort table after each micro-batch."""
    patient_months = visits.select(
        "patient_id", to_month_index("visit_date").alias("month")
    ).where(all_not_null("patient_id", "month"))
    return start_updating(patient_months, store, add_activity, interval)


def add_activity(state: StoreState, batch_df: DataFrame) -> None:
    """Merge a micro-batch of ``patient_id`` and ``month`` rows into the cohort counts.

    A patient with a new activity month is subtracted from all their previous (cohort, month) cells and
    added to their current ones. This also reassigns their cohort when an earlier visit arrives late.
    Only the partitions containing the batch's patients are read.
    """
    incoming_months = batch_df.distinct()
    partition_expr = state.hash_part("patient_id")
    stored_months = state.read(
        PATIENT_MONTHS,
        collect_partition_names(batch_df, partition_expr),
        like=incoming_months,
    ).join(incoming_months, "patient_id", "left_semi")
    changed_patients = materialize(
        stored_months.withColumn("known_month", col("month"))
        .unionByName(incoming_months, allowMissingColumns=True)
        .groupBy("patient_id")
        .agg(collect_set("known_month").alias("old"), collect_set("month").alias("new"))
        .where(size("new") > size("old"))
    )
    new_months = changed_patients.select(
        "patient_id", explode(array_except("new", "old")).alias("month")
    )
    state.merge(PATIENT_MONTHS, new_months, partition_expr, DataFrame.unionByName)

    count_deltas = changed_patients.unpivot(
        [], ["old", "new"], "side", "months"
    ).select(
        array_min("months").alias("cohort"),
        explode("months").alias("month"),
        when(col("side") == "new", 1).otherwise(-1).alias("active_patients"),
    )
    state.overwrite(
        CELLS,
        _aggregate_cohort_cells(
            state.read(CELLS, like=count_deltas).unionByName(count_deltas)
        ),
    )


def read_cohort_activity(store: TableStore) -> DataFrame:
    """Return the active patient count and cohort size for each cohort and month."""
    return store.read(CELLS).select(
        month_label("cohort").alias("cohort_month"),
        month_label("month").alias("activity_month"),
        (col("month") - col("cohort")).alias("period_number"),
        "active_patients",
        min_by("active_patients", "month")
        .over(Window.partitionBy("cohort"))
        .alias("cohort_size"),
    )


def _aggregate_cohort_cells(df: DataFrame) -> DataFrame:
    cells = df.groupBy("cohort", "month").agg(
        F.sum("active_patients").alias("active_patients")
    )
    return cells.where(col("active_patients") != 0)
