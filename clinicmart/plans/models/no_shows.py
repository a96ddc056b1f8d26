"""No-show risk model for bookings.

The features are known at booking time: lead time, age, subsidy, reminder and the patient's attendance
history before the cutoff. The outcome of a scored booking is never used.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log1p, rint, when

from clinicmart.functions.amounts import round_half_even
from clinicmart.functions.base import all_not_null, first_match
from clinicmart.functions.cleaning import to_flag, clamp
from clinicmart.functions.dates import days_between, start_of_day
from clinicmart.operators.joins import join_lookup
from clinicmart.plans.models.logistic import LogisticModel, evaluate_binary_classifier
from clinicmart.schemas import ROW_ORDER
from clinicmart.sources.outputs import JobResult, read_back, write_reports, write_table

# Each patient's no-show rate is smoothed with this many pseudo-observations at the prior rate.
PRIOR_BOOKINGS = 10
PRIOR_NO_SHOW_RATE = 0.2
DEFAULT_AGE = 40
DEFAULT_LEAD_DAYS = 7
MAX_LEAD_DAYS = 365


def run_no_show_model(appointments: DataFrame, cutoff: date, folder: str) -> JobResult:
    """Train and save a model, score the holdout bookings with the saved copy, and report evaluation metrics."""
    train_no_show_model(appointments, cutoff, folder)
    holdout = appointments.where(col("appointment_day") >= start_of_day(cutoff))
    predictions = write_table(
        score_bookings(holdout, folder), folder, "no_show_risk", "parquet"
    )
    metrics = evaluate_binary_classifier(predictions, "risk", col("label") == 1)
    return JobResult(
        {"no_show_risk": predictions}, write_reports({"quality": metrics}, folder)
    )


def train_no_show_model(appointments: DataFrame, cutoff: date, folder: str) -> None:
    """Train on labelled appointments before the cutoff, and save the coefficients and patient attendance history."""
    labelled = appointments.withColumn("label", _no_show_label()).where(
        all_not_null("label")
    )
    train = labelled.where(col("appointment_day") < start_of_day(cutoff))
    patient_history = (
        train.where(all_not_null("patient_id"))
        .groupBy("patient_id")
        .agg(count("*").alias("booked"), F.sum("label").alias("missed"))
    )
    patient_history = write_table(patient_history, folder, "patient_records", "parquet")

    # Exclude each training row from its patient's history (leave-one-out) to avoid target leakage.
    examples = join_lookup(
        train, patient_history, ["patient_id"], [ROW_ORDER]
    ).withColumns({"booked": col("booked") - 1, "missed": col("missed") - col("label")})
    model = LogisticModel.fit(examples, _build_features(), col("label"))
    write_table(
        model.to_table(appointments.sparkSession), folder, "coefficients", "parquet"
    )


def score_bookings(bookings: DataFrame, folder: str) -> DataFrame:
    """Return each booking's ``risk`` from the model saved in ``folder``, along with its ``label`` if known."""
    spark = bookings.sparkSession
    model = LogisticModel.from_table(read_back(spark, f"{folder}/coefficients.parquet"))
    enriched = join_lookup(
        bookings,
        read_back(spark, f"{folder}/patient_records.parquet"),
        ["patient_id"],
        [ROW_ORDER],
    )
    return enriched.select(
        ROW_ORDER,
        _no_show_label().alias("label"),
        model.chance(_build_features()).alias("risk"),
    )


def _no_show_label() -> Column:
    return first_match([(col("no_show") == "Yes", 1), (col("no_show") == "No", 0)])


def _build_features() -> dict[str, Column]:
    recorded_lead = col("booking_lead_days")
    lead_days = coalesce(
        when(recorded_lead.between(0, MAX_LEAD_DAYS), recorded_lead),
        clamp(days_between("scheduled_day", "appointment_day"), 0, MAX_LEAD_DAYS),
        lit(DEFAULT_LEAD_DAYS),
    )
    excess_rate = (col("missed") - PRIOR_NO_SHOW_RATE * col("booked")) / (
        col("booked") + PRIOR_BOOKINGS
    )
    return {
        "log_lead_days": round_half_even(log1p(lead_days), 1),
        "age_in_decades": rint(
            when(col("age").between(0, 120), col("age")).otherwise(DEFAULT_AGE) / 5
        )
        / 2,
        "subsidised": to_flag(col("scholarship") == 1),
        "reminded": to_flag(col("reminder_sent") == 1),
        "excess_no_show_rate": coalesce(round_half_even(excess_rate, 2), lit(0.0)),
    }
