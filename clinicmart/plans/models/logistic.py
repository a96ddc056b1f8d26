"""Logistic regression that is stored as a small coefficient table and scored with a column expression."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, floor, lit

from clinicmart.functions.amounts import safe_divide, sum_or_zero
from clinicmart.functions.base import alias_columns
from clinicmart.operators.joins import collect_parameters
from clinicmart.runtime.literals import create_literal_table
from clinicmart.runtime.scratch import checkpoint

_INTERCEPT = "(intercept)"
# Partial sums merge in nondeterministic order. Rounding off the floating-point noise makes refits reproducible.
_COEFFICIENT_DIGITS = 6
_SCORE_STEPS = 10_000


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression with an intercept and one coefficient per named feature."""

    coefficients: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Mapping[str, Column],
        successes: Column,
        trials: int = 1,
    ) -> LogisticModel:
        """Fit the probability of success, where each row has ``successes`` out of ``trials``.

        Rows with identical features are aggregated into weighted rows, so features should be binned and non-null.
        If either class is missing, returns an intercept-only model of the smoothed success rate.
        """
        counts = checkpoint(
            df.groupBy(*alias_columns(features)).agg(
                F.sum(successes).alias("yes"), F.sum(trials - successes).alias("no")
            )
        )
        n_positive, n_negative = counts.agg(
            sum_or_zero("yes"), sum_or_zero("no")
        ).first()
        if not n_positive or not n_negative:
            return cls(
                {
                    _INTERCEPT: math.log((n_positive + 1) / (n_negative + 1)),
                    **dict.fromkeys(features, 0.0),
                }
            )

        outcomes = counts.unpivot(
            list(features), ["yes", "no"], "outcome", "weight"
        ).where(col("weight") > 0)
        examples = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(
            outcomes.withColumn("label", (col("outcome") == "yes").cast("double"))
        )
        fitted = LogisticRegression(
            weightCol="weight", regParam=1 / (n_positive + n_negative), tol=1e-5
        ).fit(examples)
        values = zip(
            (_INTERCEPT, *features),
            (fitted.intercept, *fitted.coefficients),
            strict=True,
        )
        return cls(
            {name: round(float(value), _COEFFICIENT_DIGITS) for name, value in values}
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> LogisticModel:
        """Load a model from a coefficient table produced by :meth:`to_table`."""
        return cls(
            dict(
                collect_parameters(
                    table.select("feature", "coefficient"), "coefficients"
                )
            )
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``feature`` with its ``coefficient``."""
        return create_literal_table(
            spark, self.coefficients.items(), "feature string, coefficient double"
        )

    def chance(self, features: Mapping[str, Column]) -> Column:
        """Return the predicted probability of success."""
        terms = (value * self.coefficients[name] for name, value in features.items())
        return 1 / (1 + exp(-sum(terms, lit(self.coefficients[_INTERCEPT]))))


def evaluate_binary_classifier(
    df: DataFrame, score_col: str, label: Column
) -> DataFrame:
    """Return one row with the row count, ROC AUC, mean predicted probability and observed positive rate.

    Rows with a null label are excluded. Scores in the same 0.0001-wide bin count as ties, which
    bounds the size of the table used to compute the AUC.
    """
    bins = (
        df.where(label.isNotNull())
        .groupBy(floor(col(score_col) * _SCORE_STEPS).alias("step"))
        .agg(
            count_if(label).alias("yes"),
            count_if(~label).alias("no"),
            F.sum(score_col).alias("expected"),
        )
    )
    negatives_below = F.sum("no").over(Window.orderBy("step")) - col("no") / 2
    n_rows = sum_or_zero(col("yes") + col("no"))
    return bins.withColumn("outranked", negatives_below).agg(
        n_rows.alias("n_rows"),
        safe_divide(
            safe_divide(F.sum(col("yes") * col("outranked")), F.sum("yes")), F.sum("no")
        ).alias("roc_auc"),
        safe_divide(F.sum("expected"), n_rows).alias("predicted_rate"),
        safe_divide(F.sum("yes"), n_rows).alias("observed_rate"),
    )
