"""Row-level validation that splits the appointment log into clean and quarantined rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, explode, size, when

from clinicmart.functions.base import all_not_null
from clinicmart.functions.cleaning import is_no_show, nan_to_null
from clinicmart.functions.dates import to_calendar_date
from clinicmart.operators.columns import require_columns
from clinicmart.operators.grouping import split_by_key_uniqueness
from clinicmart.operators.joins import join_lookup
from clinicmart.plans.quality.reconciliation import ReconciliationError
from clinicmart.runtime.scratch import materialize
from clinicmart.schemas import ROW_ORDER, TIME_COLUMNS
from clinicmart.sources.outputs import JobResult, write_reports, write_table

CHECKED_COLUMNS = (
    ROW_ORDER,
    "patient_id",
    "appointment_id",
    *TIME_COLUMNS,
    "no_show",
    "age",
    "revenue_usd",
    "satisfaction_score",
    "booking_lead_days",
)


def with_broken_rules(appointments: DataFrame) -> DataFrame:
    """Add a ``broken_rules`` array with the names of the rules each row violates, empty for clean rows.

    Only rows with a potentially duplicate id are joined to that id's first occurrence. The rest are
    validated without a shuffle.
    """
    require_columns(appointments, CHECKED_COLUMNS, "the appointment log")
    split = split_by_key_uniqueness(appointments, "appointment_id")
    duplicate_candidates = materialize(split.rivals)
    duplicate_ids = materialize(
        duplicate_candidates.where(all_not_null("appointment_id"))
        .groupBy("appointment_id")
        .agg(F.min(ROW_ORDER).alias("_first_delivery"), count("*").alias("_deliveries"))
        .where(col("_deliveries") > 1)
        .drop("_deliveries")
    )
    violations = array_compact(
        array(
            *(when(condition, name) for name, condition in _validation_rules().items())
        )
    )
    return (
        join_lookup(
            duplicate_candidates, duplicate_ids, ["appointment_id"], [ROW_ORDER]
        )
        .unionByName(split.sole, allowMissingColumns=True)
        .withColumn("broken_rules", violations)
        .drop("_first_delivery")
    )


def validate(appointments: DataFrame, output_folder: str) -> JobResult:
    """Validate the log and write it in one pass as a table with ``clean`` and ``quarantine`` partitions.

    Raises :class:`ReconciliationError` if their row counts do not add up to the input row count.
    """
    status = when(size("broken_rules") == 0, "clean").otherwise("quarantine")
    validated = with_broken_rules(appointments).withColumn("validation", status)
    written = write_table(
        validated,
        output_folder,
        "appointments_validated",
        "parquet",
        partition_by=["validation"],
        few_partitions=True,
    )
    clean = written.where(col("validation") == "clean").drop(
        "validation", "broken_rules"
    )
    quarantine = written.where(col("validation") == "quarantine").drop("validation")

    n_clean = clean.count()
    n_quarantined = quarantine.count()
    n_input = appointments.count()
    if n_clean + n_quarantined != n_input:
        raise ReconciliationError(
            f"{n_clean} clean and {n_quarantined} quarantined rows from an input of {n_input}"
        )
    rule_counts = (
        explode_rule_violations(quarantine)
        .groupBy("rule")
        .agg(count("*").alias("n_rows"))
    )
    return JobResult(
        {"clean": clean, "quarantine": quarantine},
        write_reports({"broken_rules": rule_counts}, output_folder),
    )


def explode_rule_violations(validated: DataFrame) -> DataFrame:
    """Explode ``broken_rules`` into one row per log row and violated rule."""
    return validated.select(ROW_ORDER, explode("broken_rules").alias("rule"))


def _validation_rules() -> dict[str, Column]:
    """Map each rule name to its violation condition. Nulls violate only the rules that require a value."""
    revenue = nan_to_null("revenue_usd")
    return {
        "missing_patient": col("patient_id").isNull(),
        "missing_id": col("appointment_id").isNull(),
        "missing_day": col("appointment_day").isNull(),
        "bad_no_show": col("no_show").isNull() | ~col("no_show").isin("Yes", "No"),
        "bad_age": ~col("age").between(0, 120),
        "booked_after": to_calendar_date("scheduled_day")
        > to_calendar_date("appointment_day"),
        "bad_revenue": revenue.isNull() | (revenue < 0),
        "paid_no_show": is_no_show() & (revenue > 0),
        "bad_score": ~nan_to_null("satisfaction_score").between(1, 5),
        "bad_lead": ~col("booking_lead_days").between(0, 9999),
        "repeated_id": col(ROW_ORDER) > col("_first_delivery"),
    }
