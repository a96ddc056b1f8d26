"""Item-based recommender for treatments that a patient has not had yet.

The model predicts each treatment from the others in a basket by ridge regression (Steck,
"Embarrassingly Shallow Autoencoders for Sparse Data", 2019). It needs only a treatment co-occurrence
matrix, which Spark aggregates in one pass, and patient rows are never shuffled by treatment.
"""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    arrays_overlap,
    col,
    collect_set,
    count,
    count_if,
    get,
    pandas_udf,
    posexplode,
    when,
)

from clinicmart.functions.amounts import safe_divide
from clinicmart.functions.base import all_not_null, literal_array
from clinicmart.plans.patients.treatments import collect_treatment_ids
from clinicmart.runtime.scratch import materialize
from clinicmart.sources.outputs import JobResult, write_reports, write_table

# The ridge penalty, in units of the mean number of patients per treatment.
PENALTY = 2.0


def run_recommender(
    visits: DataFrame, treatments: DataFrame, cutoff: date, folder: str, top_k: int = 3
) -> JobResult:
    """Write each patient's recommendations based on visits before the cutoff, and report the holdout hit rate.

    The report includes a popularity baseline, which recommends the most popular treatments the patient has not had.
    """
    treatment_ids = collect_treatment_ids(treatments)
    catalogue = literal_array(treatment_ids, "string")
    is_training = col("visit_date") < cutoff
    baskets = materialize(
        visits.withColumn(
            "item", array_position(catalogue, col("treatment_id")).cast("int") - 1
        )
        .where(all_not_null("patient_id", "visit_date") & (col("item") >= 0))
        .groupBy("patient_id")
        .agg(
            collect_set(when(is_training, col("item"))).alias("had"),
            collect_set(when(~is_training, col("item"))).alias("later"),
        )
        .where(F.size("had") > 0)
    )
    cooccurrence = _build_cooccurrence_matrix(baskets, len(treatment_ids))
    by_popularity = np.argsort(-np.diag(cooccurrence), kind="stable").tolist()
    predictions = materialize(
        _with_recommendations(
            baskets, _fit_item_weights(cooccurrence), top_k
        ).withColumns(
            {
                "popular": F.slice(
                    array_except(literal_array(by_popularity, "int"), "had"), 1, top_k
                ),
                "new": array_except("later", "had"),
            }
        )
    )

    recommendations = predictions.select(
        "patient_id", posexplode("picks").alias("place", "item")
    ).select(
        "patient_id",
        (col("place") + 1).alias("sort_pos"),
        get(catalogue, col("item")).alias("treatment_id"),
    )
    metrics = predictions.where(F.size("new") > 0).agg(
        count("*").alias("testable_patients"),
        safe_divide(count_if(arrays_overlap("new", "picks")), count("*")).alias(
            "hit_rate"
        ),
        safe_divide(count_if(arrays_overlap("new", "popular")), count("*")).alias(
            "popularity_hit_rate"
        ),
    )
    tables = {
        "recommendations": write_table(
            recommendations, folder, "recommendations", "parquet"
        )
    }
    return JobResult(tables, write_reports({"quality": metrics}, folder))


def _build_cooccurrence_matrix(baskets: DataFrame, n_items: int) -> np.ndarray:
    """Count the baskets containing each pair of treatments. Each task emits one matrix, regardless of input size."""

    def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((n_items, n_items))
        for batch in batches:
            multi_hot = np.zeros((len(batch), n_items))
            multi_hot[
                np.arange(len(batch)).repeat(batch["had"].map(len)),
                np.concatenate(batch["had"].to_numpy()),
            ] = 1
            counts += multi_hot.T @ multi_hot
        nonzero_indices = np.flatnonzero(counts)
        yield pd.DataFrame(
            {"cell": nonzero_indices, "patients": counts.flat[nonzero_indices]}
        )

    pair_counts = (
        baskets.select("had")
        .mapInPandas(count_pairs, "cell bigint, patients double")
        .groupBy("cell")
        .sum("patients")
        .toArrow()
    )
    cooccurrence = np.zeros((n_items, n_items))
    cooccurrence.flat[pair_counts[0].to_numpy()] = pair_counts[1].to_numpy()
    return cooccurrence


def _fit_item_weights(cooccurrence: np.ndarray) -> np.ndarray:
    """Fit the item-item weight matrix, where entry (i, j) is treatment i's contribution to treatment j's score."""
    n_items = len(cooccurrence)
    precision = np.linalg.inv(
        cooccurrence
        + (1 + PENALTY * cooccurrence.trace() / max(n_items, 1)) * np.eye(n_items)
    )
    return -precision / np.diag(precision)


def _with_recommendations(
    baskets: DataFrame, weights: np.ndarray, top_k: int
) -> DataFrame:
    """Add ``picks``: the ``top_k`` treatments not already in the basket, by descending score."""
    # Integer-valued weights sum exactly, so a patient's scores do not depend on how rows are batched.
    quantized_weights = np.rint(weights * 1e9)

    @pandas_udf("array<int>")
    def recommend(history: pd.Series) -> pd.Series:
        seen = np.zeros((len(history), len(quantized_weights)))
        sizes = history.map(len).to_numpy()
        seen[
            np.arange(len(history)).repeat(sizes), np.concatenate(history.to_numpy())
        ] = 1
        ranked = np.argsort(
            np.where(seen > 0, np.inf, -seen @ quantized_weights), axis=1, kind="stable"
        ).astype(np.int32)
        return pd.Series(
            [
                items[: min(top_k, len(items) - size)]
                for items, size in zip(ranked, sizes, strict=True)
            ]
        )

    return baskets.withColumn("picks", recommend("had"))
