"""Approximate profiling with fixed-size sketches, for tables too large to shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
)

from clinicmart.functions.base import named
from clinicmart.operators.columns import aggregate_to_rows
from clinicmart.operators.grouping import coalesce_for_sketching
from clinicmart.plans.profiling.exact import QUARTILES, known_value

QUANTILES = {**QUARTILES, "p99": 0.99}
QUANTILE_ACCURACY = 5000
DISTINCT_SKETCH_BITS = 14


def profile_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact count, min and max, and approximate quantiles and distinct count, in one pass.

    Each quantile is an actual column value with a rank error of at most 0.02% of the count. The distinct
    count is exact up to 16,384 and has a standard error of 0.8% above that.
    """

    def build_metrics(column: Column) -> dict[str, Column]:
        quantiles = percentile_approx(
            column.cast("double"), list(QUANTILES.values()), QUANTILE_ACCURACY
        )
        return {
            "n": count(column),
            "min_value": F.min(column).cast("double"),
            "max_value": F.max(column).cast("double"),
            **{name: quantiles[index] for index, name in enumerate(QUANTILES)},
            "approx_distinct": theta_sketch_estimate(
                theta_sketch_agg(column, DISTINCT_SKETCH_BITS)
            ),
        }

    metrics_by_column = {name: build_metrics(known_value(df, name)) for name in columns}
    return aggregate_to_rows(
        coalesce_for_sketching(df), "column_name", metrics_by_column
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], support_denominator: int = 100
) -> DataFrame:
    """Find heavy hitters: values that make up at least ``1 / support_denominator`` of a column's non-null values.

    The first pass keeps ``2 * support_denominator`` counters per column (Karp, Shenker and Papadimitriou, 2003),
    which finds every heavy hitter but may include false positives. The second pass counts only these candidates.
    """
    strings = df.select(
        *(
            named(name).cast("string").alias(f"text_{index}")
            for index, name in enumerate(columns)
        )
    )
    candidates = (
        coalesce_for_sketching(strings)
        .stat.freqItems(strings.columns, support=0.5 / support_denominator)
        .first()
    )

    def build_struct(
        name: str, string_column: str, candidate_values: list[str | None]
    ) -> Column:
        is_candidate = col(string_column).isin(
            [value for value in candidate_values if value is not None]
        )
        return struct(
            lit(name).alias("column_name"),
            when(is_candidate, col(string_column)).alias("value_text"),
            col(string_column).isNotNull().alias("is_filled"),
        )

    unpivoted = strings.select(
        inline(array(*map(build_struct, columns, strings.columns, candidates)))
    ).where("is_filled")
    counts = unpivoted.groupBy("column_name", "value_text").agg(
        count("*").alias("approx_rows")
    )
    return (
        counts.withColumn(
            "non_null_rows",
            F.sum("approx_rows").over(Window.partitionBy("column_name")),
        )
        .where(
            col("value_text").isNotNull()
            & (col("approx_rows") * support_denominator >= col("non_null_rows"))
        )
        .select("column_name", "value_text", "non_null_rows", "approx_rows")
    )
