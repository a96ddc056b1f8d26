"""Drift monitoring that compares each nightly load with the same weekday in preceding weeks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, explode, lit, sequence

from clinicmart.functions.amounts import safe_divide, sum_or_zero
from clinicmart.functions.base import all_not_null
from clinicmart.operators.joins import broadcast_if_small
from clinicmart.runtime.scratch import materialize

MONITORED_COLUMNS = (
    "clinic_id",
    "treatment_id",
    "acquisition_channel",
    "gender",
    "no_show",
)
BASELINE_WEEKS = 4

_REPORT_KEYS = ["load_date", "column_name"]


def compare_loads(
    log: DataFrame,
    columns: Sequence[str] = MONITORED_COLUMNS,
    weeks: int = BASELINE_WEEKS,
) -> DataFrame:
    """Report volume, null rate, previously unseen values and distribution drift per load date and column.

    Dates with no load are included if their baseline has rows. ``mix_shift`` is the total variation distance:
    the share of the load's rows that would have to change value to match the baseline. The log is scanned
    once to compute value counts.
    """
    labels = log.select(
        col("loaded_on").alias("load_date"),
        *(col(name).cast("string") for name in columns)
    )
    counts = materialize(
        labels.unpivot("load_date", None, "column_name", "value")
        .groupBy(*_REPORT_KEYS, "value")
        .count()
    )

    is_current = col("weeks_on") == 0
    comparison = (
        counts.withColumn("weeks_on", explode(sequence(lit(0), lit(weeks))))
        .withColumn("load_date", date_add("load_date", 7 * col("weeks_on")))
        .where(col("load_date") <= counts.agg(F.max("load_date")).scalar())
        .groupBy(*_REPORT_KEYS, "value")
        .agg(
            sum_or_zero("count", is_current).alias("own"),
            sum_or_zero("count", ~is_current).alias("usual"),
        )
    )
    totals = comparison.groupBy(*_REPORT_KEYS).agg(
        F.sum("own").alias("n_rows"), F.sum("usual").alias("baseline_rows")
    )
    current_share = safe_divide("own", "n_rows")
    baseline_share = safe_divide("usual", "baseline_rows")
    metrics = (
        comparison.join(totals, _REPORT_KEYS)
        .groupBy(*totals.columns)
        .agg(
            safe_divide(weeks * col("n_rows"), "baseline_rows").alias("volume_ratio"),
            safe_divide(sum_or_zero("own", ~all_not_null("value")), "n_rows").alias(
                "null_share"
            ),
            safe_divide(
                sum_or_zero("usual", ~all_not_null("value")), "baseline_rows"
            ).alias("baseline_null_share"),
            (F.sum(F.abs(current_share - baseline_share)) / 2).alias("mix_shift"),
        )
    )
    first_seen = (
        counts.where(all_not_null("value"))
        .groupBy("column_name", "value")
        .agg(F.min("load_date").alias("load_date"))
    )
    return metrics.join(
        broadcast_if_small(first_seen.groupBy(*_REPORT_KEYS).count()),
        _REPORT_KEYS,
        "left",
    ).select(
        *metrics.columns[:-1],
        coalesce("count", lit(0)).alias("new_values"),
        "mix_shift"
    )
