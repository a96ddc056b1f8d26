"""Multi-touch revenue attribution for patients who book through several channels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from clinicmart.functions.amounts import cents, cents_to_dollars, sum_or_zero
from clinicmart.functions.base import all_not_null
from clinicmart.operators.ordering import (
    OrderedRows,
    group_sum,
    last_non_null,
    row_number,
    running_sum,
)
from clinicmart.schemas import ROW_ORDER


def attribute_revenue(appointments: DataFrame) -> DataFrame:
    """Return each channel's touch count and its first-touch, last-touch and linear attributed revenue.

    Linear attribution splits the revenue of a patient's k-th touch evenly across touches 1 to k. Each
    touch therefore receives the ``revenue / k`` share from itself and from every later touch, which
    can be computed with a running sum instead of a self-join.
    """
    touches = appointments.where(
        all_not_null("patient_id", "acquisition_channel")
    ).select(
        "patient_id",
        ROW_ORDER,
        col("acquisition_channel").alias("channel"),
        cents().alias("cents"),
    )
    share = col("cents") / col("touch_no")
    attributed_touches = (
        OrderedRows.of(touches, ["patient_id"], [ROW_ORDER])
        .add(touch_no=row_number())
        .add(
            first_channel=last_non_null(when(col("touch_no") == 1, col("channel"))),
            shares_so_far=running_sum(share),
            all_shares=group_sum(share),
        )
        .rows()
    )
    channel_pair_totals = attributed_touches.groupBy("first_channel", "channel").agg(
        count("*").alias("touches"),
        F.sum("cents").alias("cents"),
        F.sum(col("all_shares") - col("shares_so_far") + share).alias("linear_cents"),
    )

    unpivoted = channel_pair_totals.unpivot(
        ["touches", "cents", "linear_cents"],
        ["first_channel", "channel"],
        "role",
        "acquisition_channel",
    )
    is_touch_channel = col("role") == "channel"
    return unpivoted.groupBy("acquisition_channel").agg(
        sum_or_zero("touches", is_touch_channel).alias("touches"),
        cents_to_dollars(sum_or_zero("cents", ~is_touch_channel)).alias(
            "first_touch_revenue"
        ),
        cents_to_dollars(sum_or_zero("cents", is_touch_channel)).alias(
            "last_touch_revenue"
        ),
        cents_to_dollars(sum_or_zero("linear_cents", is_touch_channel)).alias(
            "linear_revenue"
        ),
    )
