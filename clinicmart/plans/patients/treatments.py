"""Treatment transition analysis and frequent itemset mining."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    datediff,
    explode,
    percentile,
    product,
    sort_array,
    when,
)

from clinicmart.functions.amounts import safe_divide
from clinicmart.functions.base import all_not_null
from clinicmart.operators.joins import broadcast_if_small, collect_parameters
from clinicmart.operators.ordering import OrderedRows, lag_columns
from clinicmart.plans.registry.visits import distinct_visits
from clinicmart.runtime.scratch import materialize

MAX_TREATMENTS = 2000


def collect_treatment_ids(treatments: DataFrame) -> list[str]:
    """Collect the sorted treatment ids to the driver, for models with one parameter per treatment pair."""
    return sorted(
        row.treatment_id
        for row in collect_parameters(
            treatments.select("treatment_id"), "treatments", MAX_TREATMENTS
        )
    )


def build_treatment_transitions(
    visits: DataFrame, treatments: DataFrame, group_keys: Sequence[str], attribute: str
) -> DataFrame:
    """Pair consecutive visits per group, with their ``attribute`` as ``source`` and ``target``, plus ``gap_days``."""
    catalogue = treatments.select("treatment_id", col(attribute).alias("target"))
    matched = visits.where(all_not_null(*group_keys, "visit_date")).join(
        broadcast_if_small(catalogue), "treatment_id"
    )
    ordered = OrderedRows.of(
        distinct_visits(matched, *group_keys, "visit_date", "target"),
        group_keys,
        ["visit_date", "visit_id"],
    )
    transitions = (
        ordered.add(before=lag_columns("target", "visit_date"))
        .rows()
        .where(all_not_null("before"))
    )
    return transitions.select(
        *group_keys,
        col("before.target").alias("source"),
        "target",
        datediff("visit_date", "before.visit_date").alias("gap_days"),
    )


def summarize_category_transitions(
    visits: DataFrame, treatments: DataFrame
) -> DataFrame:
    """Summarize treatment loyalty: transition count, share, patient count and gap in days per category pair."""
    pair_keys = ["source", "target"]
    # Count transitions per patient and per gap length in one pass; the gap histogram gives the median.
    counts = (
        build_treatment_transitions(visits, treatments, ["patient_id"], "category")
        .groupingSets(
            [[*pair_keys, "patient_id"], [*pair_keys, "gap_days"]],
            *pair_keys,
            "patient_id",
            "gap_days",
        )
        .agg(count("*").alias("copies"))
    )
    transition_stats = counts.groupBy(*pair_keys).agg(
        F.sum(when(all_not_null("gap_days"), col("copies"))).alias("steps"),
        count("patient_id").alias("patients"),
        F.sum(col("gap_days") * col("copies")).alias("total_days"),
        percentile("gap_days", 0.5, col("copies")).alias("median_gap_days"),
    )
    return transition_stats.select(
        col("source").alias("from_category"),
        col("target").alias("to_category"),
        "steps",
        "patients",
        safe_divide("steps", F.sum("steps").over(Window.partitionBy("source"))).alias(
            "share"
        ),
        safe_divide("total_days", "steps").alias("avg_gap_days"),
        "median_gap_days",
    )


def compute_stationary_distribution(
    visits: DataFrame, treatments: DataFrame
) -> DataFrame:
    """Compute each clinic's long-run treatment mix as the stationary distribution of its transition matrix.

    Transitions are pre-aggregated in Spark, so each clinic's task receives at most one row per treatment pair.
    Additive smoothing (one pseudocount per source, split evenly across targets) makes the solution unique.
    """
    treatment_ids = collect_treatment_ids(treatments)

    def solve_for_clinic(pdf: pd.DataFrame) -> pd.DataFrame:
        size = len(treatment_ids)
        index = pd.Index(treatment_ids)
        counts = np.zeros((size, size), dtype=np.int64)
        counts[index.get_indexer(pdf["source"]), index.get_indexer(pdf["target"])] = (
            pdf["count"]
        )
        outgoing_counts = counts.sum(axis=1)
        transition_matrix = (counts + 1 / size) / (outgoing_counts[:, None] + 1)
        shares = np.linalg.solve(
            (np.eye(size) - transition_matrix + 1).T, np.ones(size)
        )
        return pd.DataFrame(
            {
                "clinic_id": pdf["clinic_id"].iloc[0],
                "treatment_id": treatment_ids,
                "steps_from": outgoing_counts,
                "long_run_share": shares,
            }
        )

    transition_counts = (
        build_treatment_transitions(
            visits, treatments, ["patient_id", "clinic_id"], "treatment_id"
        )
        .groupBy("clinic_id", "source", "target")
        .count()
    )
    return transition_counts.groupBy("clinic_id").applyInPandas(
        solve_for_clinic,
        "clinic_id string, treatment_id string, steps_from bigint, long_run_share double",
    )


def find_frequent_itemsets(
    visits: DataFrame, support_denominator: int = 200, min_patients: int = 5
) -> DataFrame:
    """Find sets of two or more treatments that are frequently taken by the same patient.

    An itemset needs at least ``min_patients`` patients and a support of at least ``1 / support_denominator``.
    ``lift`` is the ratio of its support to the support expected if its treatments were independent.
    FP-growth avoids enumerating the subsets of each basket.
    """
    baskets = materialize(
        visits.where(all_not_null("patient_id", "treatment_id"))
        .groupBy("patient_id")
        .agg(collect_set("treatment_id").alias("items"))
        .select("items")
    )
    n_baskets = baskets.count()
    min_count = max(min_patients, -(-n_baskets // support_denominator))
    # Subtract 0.5 so that floating-point error cannot push FP-growth's threshold above min_count.
    min_support = (min_count - 0.5) / max(n_baskets, min_count)
    itemsets = materialize(
        FPGrowth(minSupport=min_support)
        .fit(baskets)
        .freqItemsets.where(col("freq") >= min_count)
    )

    item_counts = itemsets.where(F.size("items") == 1).select(
        col("items")[0].alias("item"), col("freq").alias("takers")
    )
    exploded_itemsets = itemsets.where(F.size("items") > 1).select(
        sort_array("items").alias("items"), "freq", explode("items").alias("item")
    )
    return (
        exploded_itemsets.join(broadcast_if_small(item_counts), "item")
        .groupBy("items", "freq")
        .agg(product(col("takers") / n_baskets).alias("expected"))
        .select(
            array_join("items", "+").alias("bundle"),
            F.size("items").alias("bundle_size"),
            col("freq").alias("patients"),
            (col("freq") / n_baskets).alias("support"),
            (col("freq") / n_baskets / col("expected")).alias("lift"),
        )
    )
