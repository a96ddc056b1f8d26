"""Recency, frequency and monetary (RFM) scores, and the value tiers derived from them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from clinicmart.functions.amounts import sum_dollars
from clinicmart.functions.bands import value_tier
from clinicmart.functions.base import all_not_null
from clinicmart.functions.cleaning import is_attended
from clinicmart.functions.dates import elapsed_days
from clinicmart.operators.quantiles import approximate_bins, rank_bins
from clinicmart.runtime.scratch import materialize

METRICS = ("recency_days", "frequency", "monetary")
SCORES = ("r_score", "f_score", "m_score", "rfm_score", "ltv_tier")

Quartiles = Callable[[DataFrame], dict[str, Column]]


def exact_quartiles(patients: DataFrame) -> dict[str, Column]:
    """Split each metric into four equal-frequency bins, breaking ties by patient ID."""
    return rank_bins(patients, METRICS, tie_break="patient_id")


def approximate_quartiles(patients: DataFrame) -> dict[str, Column]:
    """Bin each metric using approximate quartile boundaries. Tied values fall in the same bin."""
    return approximate_bins(patients, METRICS)


def rfm_totals(condition: Column | None = None) -> list[Column]:
    """Return the per-patient aggregate expressions for :func:`score_patients`, over rows matching ``condition``."""
    condition = lit(True) if condition is None else condition
    return [
        F.max(when(condition, col("appointment_day"))).alias("last_appointment"),
        count_if(condition & is_attended()).alias("frequency"),
        sum_dollars(where=condition).alias("monetary"),
    ]


def fit_scorer(
    totals: DataFrame, quartile_fn: Quartiles = exact_quartiles
) -> Callable[[DataFrame], DataFrame]:
    """Compute the quartiles of ``totals`` and return a transformation that scores its rows without a shuffle.

    The transformation adds recency, the three scores from 1 to 4, their sum and the value tier.
    Recency is relative to the latest appointment in the whole log, so ``totals`` should include the row
    with a null patient ID. ``totals`` is scanned several times and should be materialized.
    """
    latest_appointment = lit(
        totals.agg(F.max("last_appointment").cast("string")).first()[0]
    ).cast("timestamp_ntz")
    recency = elapsed_days("last_appointment", latest_appointment)
    quartiles = quartile_fn(
        totals.where(all_not_null("patient_id")).withColumn("recency_days", recency)
    )
    scores = {
        "r_score": 5 - quartiles["recency_days"],
        "f_score": quartiles["frequency"],
        "m_score": quartiles["monetary"],
    }

    def add_scores(patients: DataFrame) -> DataFrame:
        return (
            patients.withColumn("recency_days", recency)
            .withColumns(scores)
            .withColumn("rfm_score", col("r_score") + col("f_score") + col("m_score"))
            .withColumn("ltv_tier", value_tier("rfm_score"))
        )

    return add_scores


def score_patients(
    totals: DataFrame, quartile_fn: Quartiles = exact_quartiles
) -> DataFrame:
    """Add quartile-based RFM scores and a value tier to the totals of each patient with a non-null ID."""
    totals = materialize(totals)
    return totals.where(all_not_null("patient_id")).transform(
        fit_scorer(totals, quartile_fn)
    )


def segment_patients(
    appointments: DataFrame, quartile_fn: Quartiles = exact_quartiles
) -> DataFrame:
    """Return one row per patient with only the RFM metrics, scores and value tier."""
    totals = appointments.groupBy("patient_id").agg(*rfm_totals())
    return score_patients(totals, quartile_fn).select("patient_id", *METRICS, *SCORES)
