"""Visit deduplication and denormalization with dimension attributes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clinicmart.functions.base import ColumnOrName
from clinicmart.operators.joins import broadcast_if_small, join_lookup


def distinct_visits(visits: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``visit_id`` and the given columns, deduplicated to one row per visit.

    Rows that share an ID are exact duplicates, so ``distinct`` is sufficient, and its partial aggregation
    collapses heavily duplicated rows before the shuffle.
    """
    return visits.select("visit_id", *columns).distinct()


def denormalize_visits(
    visits: DataFrame, clinics: DataFrame, treatments: DataFrame, patients: DataFrame
) -> DataFrame:
    """Join each distinct visit to its clinic, treatment and patient attributes, which are null if unmatched."""
    patient_dim = patients.select(
        "patient_id", "acquisition_channel", col("clinic_id").alias("home_clinic_id")
    )
    clinic_dim = clinics.select(
        "clinic_id", "clinic_name", col("tier").alias("clinic_tier"), "city", "state"
    )
    treatment_dim = treatments.select(
        "treatment_id", "treatment_name", "category", "base_price"
    )
    deduplicated = distinct_visits(visits, "patient_id", "clinic_id", "treatment_id")
    return (
        join_lookup(deduplicated, patient_dim, ["patient_id"], ["visit_id"])
        .join(broadcast_if_small(clinic_dim), "clinic_id", "left")
        .join(broadcast_if_small(treatment_dim), "treatment_id", "left")
        .select(
            "visit_id",
            *clinic_dim.columns[1:],
            *treatment_dim.columns[1:],
            "acquisition_channel",
            col("clinic_tier").eqNullSafe("premium").alias("is_premium"),
            (col("clinic_id") == col("home_clinic_id")).alias("at_home_clinic"),
        )
    )
