"""Predict each patient's return probability and number of active months over a horizon.

The model is trained on patient snapshots taken one horizon before the cutoff, labelled with their
subsequent activity up to the cutoff. It then scores snapshots taken at the cutoff.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    least,
    lit,
    log,
    log1p,
    rint,
    struct,
    var_pop,
    when,
)

from clinicmart.functions.amounts import safe_divide
from clinicmart.functions.base import all_not_null
from clinicmart.functions.cleaning import to_flag
from clinicmart.functions.dates import date_to_month_index, to_month_index, month_start
from clinicmart.operators.columns import combine_single_row_tables
from clinicmart.plans.models.logistic import LogisticModel, evaluate_binary_classifier
from clinicmart.plans.registry.visits import distinct_visits
from clinicmart.runtime.scratch import materialize
from clinicmart.sources.outputs import JobResult, write_reports, write_table

DEFAULT_GAP_DAYS = 60
DEFAULT_SATISFACTION = 4


def run_return_model(
    visits: DataFrame, patients: DataFrame, cutoff: date, horizon: int, folder: str
) -> JobResult:
    """Write the predictions and their evaluation metrics for ``horizon`` months starting at the cutoff month."""
    predictions = write_table(
        predict_returns(visits, patients, cutoff, horizon),
        folder,
        "return_predictions",
        "parquet",
    )
    mse = avg((col("expected_months") - col("active_months")) ** 2)
    metrics = combine_single_row_tables(
        evaluate_binary_classifier(
            predictions, "return_probability", col("active_months") > 0
        ),
        predictions.agg(
            safe_divide(mse, var_pop("active_months")).alias("unexplained_variance")
        ),
    )
    return JobResult(
        {"return_predictions": predictions}, write_reports({"quality": metrics}, folder)
    )


def predict_returns(
    visits: DataFrame, patients: DataFrame, cutoff: date, horizon: int
) -> DataFrame:
    """Return actual and predicted activity for each patient with a visit before the cutoff month.

    This is a hurdle model: the first stage predicts the probability of returning at all, and the second
    the probability of each additional active month, conditional on returning.
    """
    cutoff_month = date_to_month_index(cutoff)
    per_patient = (
        distinct_visits(
            visits.where(all_not_null("patient_id", "visit_date")),
            "patient_id",
            "visit_date",
            "satisfaction",
        )
        .groupBy("patient_id")
        .agg(
            _patient_snapshot(cutoff_month - horizon, horizon).alias("then"),
            _patient_snapshot(cutoff_month, horizon).alias("now"),
        )
    )
    snapshots = materialize(
        per_patient.join(
            patients.select("patient_id", "first_visit_date"), "patient_id", "left"
        )
    )
    train, holdout = (
        snapshots.select("patient_id", "first_visit_date", f"{snapshot_col}.*").where(
            col("past_visits") > 0
        )
        for snapshot_col in ("then", "now")
    )

    features = _build_features()
    active = col("active_months")
    return_prob = LogisticModel.fit(train, features, to_flag(active > 0)).chance(
        features
    )
    repeat_prob = LogisticModel.fit(
        train.where(active > 0), features, active - 1, trials=horizon - 1
    ).chance(features)
    return holdout.select(
        "patient_id",
        "past_visits",
        "active_months",
        return_prob.alias("return_probability"),
        (return_prob * (1 + (horizon - 1) * repeat_prob)).alias("expected_months"),
    )


def _patient_snapshot(month_index: int, horizon: int) -> Column:
    """Aggregate a patient's visits before ``month_index`` and count active months in the horizon starting there."""
    offset = to_month_index("visit_date") - month_index
    prior_visit_date = when(offset < 0, col("visit_date"))
    return struct(
        month_start(lit(month_index)).alias("today"),
        count(prior_visit_date).alias("past_visits"),
        count_if(offset.between(-horizon, -1)).alias("recent_visits"),
        F.min(prior_visit_date).alias("first_day"),
        F.max(prior_visit_date).alias("last_day"),
        avg(when(offset < 0, col("satisfaction"))).alias("satisfaction"),
        sum(
            F.max(to_flag(offset == months_ahead)) for months_ahead in range(horizon)
        ).alias("active_months"),
    )


def _build_features() -> dict[str, Column]:
    n_visits = col("past_visits")
    recency_days = datediff("today", "last_day")
    mean_gap_days = (datediff("last_day", "first_day") + DEFAULT_GAP_DAYS) / n_visits
    features = {
        "log_visits": log(n_visits),
        "came_once": to_flag(n_visits == 1),
        "log_recent_visits": log1p("recent_visits"),
        "log_absence": log1p(recency_days),
        "absent_quarters": least(recency_days / 91, lit(4)),
        "log_overdue": log1p(recency_days / mean_gap_days),
        "log_tenure": log1p(datediff("today", least("first_day", "first_visit_date"))),
        "satisfaction": coalesce(rint("satisfaction"), lit(DEFAULT_SATISFACTION)),
    }
    return {name: rint(value * 4) / 4 for name, value in features.items()}
