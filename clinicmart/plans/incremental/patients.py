"""Incrementally maintained totals per patient.

The store holds mergeable partial aggregates: sums and counts rather than means, the set of categories
rather than its size, and each attribute's first non-null value together with its source row number.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    size,
    struct,
    when,
)

from clinicmart.functions.amounts import cents, cents_to_dollars, safe_divide
from clinicmart.functions.base import all_not_null
from clinicmart.functions.cleaning import is_attended
from clinicmart.functions.dates import to_calendar_date
from clinicmart.plans.marts.dimensions import SCORE_SCALE, scaled_satisfaction
from clinicmart.schemas import ROW_ORDER
from clinicmart.sources.store import StoreState, TableStore

TOTALS_TABLE = "patient_totals"

_ATTRIBUTES = ("email", "clinic_id")
_SUMS = (
    "total_appointments",
    "attended_visits",
    "revenue_cents",
    "score_sum",
    "score_count",
)


def merge_patient_totals(store: TableStore, load_id: str, load_df: DataFrame) -> bool:
    """Merge a load into the stored totals. Only partitions containing its patients are read and rewritten."""

    def apply_load(state: StoreState) -> None:
        state.merge(
            TOTALS_TABLE,
            _aggregate_by_patient(load_df),
            state.hash_part("patient_id"),
            _merge_totals,
        )

    return store.apply(load_id, apply_load)


def read_patient_totals(store: TableStore) -> DataFrame:
    """Read each patient's totals. The result matches a full rebuild over all loads."""
    return store.read(TOTALS_TABLE).select(
        "patient_id",
        *(col(name)[name].alias(name) for name in _ATTRIBUTES),
        "first_visit_date",
        "last_visit_date",
        "total_appointments",
        "attended_visits",
        cents_to_dollars("revenue_cents").alias("lifetime_revenue"),
        safe_divide(col("score_sum") / SCORE_SCALE, "score_count").alias(
            "avg_satisfaction"
        ),
        size("categories").cast("bigint").alias("treatment_diversity"),
    )


def _aggregate_by_patient(load_df: DataFrame) -> DataFrame:
    return (
        load_df.where(all_not_null("patient_id"))
        .groupBy("patient_id")
        .agg(
            *(
                F.min(when(all_not_null(name), struct(ROW_ORDER, name))).alias(name)
                for name in _ATTRIBUTES
            ),
            to_calendar_date(F.min("appointment_day")).alias("first_visit_date"),
            to_calendar_date(F.max("appointment_day")).alias("last_visit_date"),
            count("appointment_id").alias("total_appointments"),
            count_if(is_attended()).alias("attended_visits"),
            F.sum(cents()).alias("revenue_cents"),
            F.sum(scaled_satisfaction()).alias("score_sum"),
            count(scaled_satisfaction()).alias("score_count"),
            collect_set("treatment_category").alias("categories"),
        )
    )


def _merge_totals(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    return (
        existing_df.unionByName(incoming_df)
        .groupBy("patient_id")
        .agg(
            *(F.min(name).alias(name) for name in (*_ATTRIBUTES, "first_visit_date")),
            F.max("last_visit_date").alias("last_visit_date"),
            *(F.sum(name).alias(name) for name in _SUMS),
            array_distinct(flatten(collect_list("categories"))).alias("categories"),
        )
    )
