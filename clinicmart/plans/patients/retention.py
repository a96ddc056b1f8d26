"""Patient retention and time-to-return reports.

Both reports aggregate each patient's visits into a set of distinct months or days, so the set size
is bounded by the date range regardless of how many visits an account has.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    get,
    inline,
    lit,
    product,
    size,
    sort_array,
    stack,
    when,
)

from clinicmart.functions.base import all_not_null, first_match, with_neighbours
from clinicmart.functions.dates import month_label, to_month_index

_FLOWS = ("new_patients", "retained", "reactivated", "lapsed")


def patient_flow(visits: DataFrame) -> DataFrame:
    """Count new, retained, reactivated and lapsed patients per clinic and month.

    A patient is lapsed if they visited the clinic in the previous month but not in the current one.
    """
    month = col("value")
    inflow = first_match(
        [
            (~all_not_null("before"), "new_patients"),
            (col("before") == month - 1, "retained"),
        ],
        "reactivated",
    )
    outflow = when(~col("after").eqNullSafe(month + 1), "lapsed")
    flows = (
        visits.where(all_not_null("patient_id", "clinic_id", "visit_date"))
        .groupBy("clinic_id", "patient_id")
        .agg(sort_array(collect_set(to_month_index("visit_date"))).alias("months"))
        .select("clinic_id", inline(with_neighbours("months")))
        .select(
            "clinic_id",
            stack(lit(2), month, inflow, month + 1, outflow).alias("month", "flow"),
        )
        .where(all_not_null("flow"))
    )
    monthly_counts = flows.groupBy("clinic_id", "month").agg(
        count_if(col("flow") != "lapsed").alias("active_patients"),
        *(count_if(col("flow") == flow).alias(flow) for flow in _FLOWS),
    )
    last_month = F.max(when(col("active_patients") > 0, col("month"))).over(
        Window.partitionBy()
    )
    return (
        monthly_counts.withColumn("last_month", last_month)
        .where(col("month") <= col("last_month"))
        .select(
            "clinic_id",
            month_label("month").alias("yearmonth"),
            "active_patients",
            *_FLOWS,
        )
    )


def compute_survival_curves(
    patients: DataFrame, visits: DataFrame, horizon: date
) -> DataFrame:
    """Compute Kaplan-Meier curves of the days from first to second visit, per acquisition channel.

    Patients who have not returned by ``horizon`` are right-censored at that date.
    """
    visit_dates = sort_array(collect_set("visit_date"))
    durations = (
        visits.where(all_not_null("patient_id") & (col("visit_date") <= horizon))
        .groupBy("patient_id")
        .agg(
            (size(visit_dates) > 1).alias("came_back"),
            datediff(
                coalesce(get(visit_dates, 1), lit(horizon)), get(visit_dates, 0)
            ).alias("elapsed_days"),
        )
    )
    counts = (
        durations.join(
            patients.where(all_not_null("acquisition_channel")), "patient_id"
        )
        .groupBy("acquisition_channel", "elapsed_days")
        .agg(count("*").alias("leaving"), count_if("came_back").alias("returned"))
    )
    channel_window = Window.partitionBy("acquisition_channel")
    survival = product(1 - col("returned") / col("at_risk")).over(
        channel_window.orderBy("elapsed_days")
    )
    return (
        counts.withColumn(
            "at_risk",
            F.sum("leaving").over(channel_window.orderBy(desc("elapsed_days"))),
        )
        .where(col("returned") > 0)
        .select(
            "acquisition_channel",
            "elapsed_days",
            "at_risk",
            "returned",
            survival.alias("not_yet_returned"),
        )
    )
