"""Detect data quality issues in the log that silently propagate to the marts, and measure their impact."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, first, lit

from clinicmart.functions.amounts import (
    cents,
    cents_to_dollars,
    safe_divide,
    sum_or_zero,
)
from clinicmart.functions.base import all_not_null
from clinicmart.functions.dates import month_label, to_month_index
from clinicmart.functions.text import normalize
from clinicmart.operators.columns import stack_columns
from clinicmart.operators.grouping import get_latest_versions
from clinicmart.operators.joins import broadcast_if_small
from clinicmart.schemas import ROW_ORDER

LABEL_COLUMNS = (
    "gender",
    "no_show",
    "clinic_id",
    "clinic_tier",
    "treatment_category",
    "acquisition_channel",
)


def find_label_variants(
    log: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Find labels that differ from the most common spelling only in case or whitespace.

    The marts compare strings exactly, so each variant forms a separate group. The result can also be
    used as a mapping to standardize the labels.
    """
    labels = stack_columns(
        log, "column_name", "label", {name: col(name) for name in columns}
    )
    counts = labels.groupBy("column_name", "label").agg(count("*").alias("n_rows"))
    variant_window = Window.partitionBy("column_name", normalize("label"))
    return counts.select(
        "column_name",
        "label",
        first("label")
        .over(variant_window.orderBy(desc("n_rows"), "label"))
        .alias("usual_label"),
        "n_rows",
        safe_divide("n_rows", F.sum("n_rows").over(variant_window)).alias("share"),
    ).where(col("label") != col("usual_label"))


def find_stale_attributes(
    log: DataFrame, clinics: DataFrame, treatments: DataFrame
) -> DataFrame:
    """Find denormalized names, tiers and categories that differ from the catalogues, with their load date ranges.

    These mismatches make dashboard totals depend on whether the fact or the dimension column is used for slicing.
    """
    specs = (
        (clinics, "clinic_id", {"clinic_name": "clinic_name", "clinic_tier": "tier"}),
        (
            treatments,
            "treatment_id",
            {"treatment_name": "treatment_name", "treatment_category": "category"},
        ),
    )
    return reduce(
        DataFrame.unionByName, (_find_catalog_mismatches(log, *spec) for spec in specs)
    )


def measure_double_counting(log: DataFrame) -> DataFrame:
    """Compare monthly row counts and revenue before and after deduplicating to each appointment's latest version.

    The marts count every version. Rows with a null appointment id cannot be deduplicated and are
    excluded from both sides.
    """
    all_versions = log.where(all_not_null("appointment_id")).select(
        "appointment_id",
        ROW_ORDER,
        to_month_index("appointment_day").alias("month"),
        cents().alias("cents"),
    )
    latest_versions = get_latest_versions(all_versions, "appointment_id").withColumn(
        "is_current", lit(True)
    )
    is_current = col("is_current")
    totals = (
        all_versions.withColumn("is_current", lit(False))
        .unionByName(latest_versions)
        .where(all_not_null("month"))
        .groupBy("month")
        .agg(
            month_label("month").alias("yearmonth"),
            count_if(~is_current).alias("delivered_rows"),
            count_if(is_current).alias("current_appointments"),
            cents_to_dollars(sum_or_zero("cents", ~is_current)).alias(
                "delivered_revenue"
            ),
            cents_to_dollars(sum_or_zero("cents", is_current)).alias("current_revenue"),
        )
    )
    return totals.drop("month").withColumn(
        "revenue_inflation", safe_divide("delivered_revenue", "current_revenue") - 1
    )


def _find_catalog_mismatches(
    log: DataFrame, catalogue: DataFrame, key: str, column_map: dict[str, str]
) -> DataFrame:
    recorded = (
        log.unpivot([key, "loaded_on"], list(column_map), "attribute", "recorded")
        .groupBy(key, "attribute", "recorded")
        .agg(
            count("*").alias("n_rows"),
            F.min("loaded_on").alias("first_loaded_on"),
            F.max("loaded_on").alias("last_loaded_on"),
        )
    )
    expected = (
        catalogue.select(key, *column_map.values())
        .toDF(key, *column_map)
        .unpivot(key, None, "attribute", "listed")
    )
    return (
        recorded.join(broadcast_if_small(expected), [key, "attribute"])
        .where(~col("recorded").eqNullSafe(col("listed")))
        .select(
            "attribute",
            col(key).alias("catalog_id"),
            "recorded",
            "listed",
            *recorded.columns[3:]
        )
    )
