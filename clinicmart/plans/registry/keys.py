"""Deterministic, gap-free surrogate keys that do not depend on physical row order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from clinicmart.functions.text import surrogate_key
from clinicmart.operators.joins import join_lookup
from clinicmart.operators.ordering import add_global_row_number
from clinicmart.plans.registry.visits import distinct_visits

PATIENT_KEY_DIGITS = 5
VISIT_KEY_DIGITS = 6


def assign_patient_keys(patients: DataFrame) -> DataFrame:
    """Assign ``seq`` and ``patient_key`` (``P00001`` ...) ordered by first visit date, nulls last."""
    order_by = [asc_nulls_last("first_visit_date"), "patient_id"]
    numbered = add_global_row_number(
        patients.select("patient_id", "first_visit_date"), order_by, "seq"
    )
    return numbered.select(
        "patient_id",
        "seq",
        surrogate_key("P", "seq", PATIENT_KEY_DIGITS).alias("patient_key"),
    )


def assign_visit_keys(visits: DataFrame, patients: DataFrame) -> DataFrame:
    """Assign ``seq`` and ``visit_key`` (``V000001`` ...) ordered by patient and date, with unknown patients last."""
    patient_seqs = assign_patient_keys(patients).select(
        "patient_id", col("seq").alias("patient_seq")
    )
    joined = join_lookup(
        distinct_visits(visits, "patient_id", "visit_date"),
        patient_seqs,
        ["patient_id"],
        ["visit_id"],
    )
    order_by = [asc_nulls_last("patient_seq"), asc_nulls_last("visit_date"), "visit_id"]
    return add_global_row_number(joined.drop("patient_id"), order_by, "seq").select(
        "visit_id",
        "seq",
        surrogate_key("V", "seq", VISIT_KEY_DIGITS).alias("visit_key"),
        surrogate_key("P", "patient_seq", PATIENT_KEY_DIGITS).alias("patient_key"),
    )
