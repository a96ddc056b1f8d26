"""Billing outlier detection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clinicmart.functions.amounts import cents, cents_to_dollars
from clinicmart.functions.base import all_not_null, first_match
from clinicmart.operators.joins import join_lookup
from clinicmart.operators.quantiles import exact_quantiles
from clinicmart.plans.registry.visits import distinct_visits
from clinicmart.runtime.scratch import materialize


def find_billing_outliers(
    visits: DataFrame, low_percent: int = 75, high_percent: int = 130
) -> DataFrame:
    """Return visits billed below ``low_percent`` or above ``high_percent`` of the median for their clinic and treatment.

    Amounts are compared in cents, so an amount exactly on a threshold is not an outlier.
    """
    group_keys = ["clinic_id", "treatment_id"]
    billed = materialize(
        distinct_visits(
            visits.where(all_not_null(*group_keys) & (cents() > 0)),
            *group_keys,
            cents().alias("cents"),
        )
    )
    medians = materialize(exact_quantiles(billed, group_keys, "cents", {"median": 0.5}))
    direction = first_match(
        [
            (col("cents") * 100 < col("median") * low_percent, "low"),
            (col("cents") * 100 > col("median") * high_percent, "high"),
        ]
    )
    flagged = join_lookup(billed, medians, group_keys, ["visit_id"]).withColumn(
        "direction", direction
    )
    return flagged.where(all_not_null("direction")).select(
        "visit_id",
        *group_keys,
        cents_to_dollars("cents").alias("revenue_usd"),
        cents_to_dollars("median").alias("median_usd"),
        col("n").alias("group_visits"),
        "direction",
    )
