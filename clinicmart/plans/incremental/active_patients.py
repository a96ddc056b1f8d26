"""Approximate distinct counts of attending patients, rolled up from one stored sketch per clinic and month.

Each theta sketch depends only on the set of patients, not on row order or duplicate rows.
It is exact up to 8,192 patients and has a standard error of 1.1% above that.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from clinicmart.functions.base import all_not_null
from clinicmart.functions.cleaning import is_attended
from clinicmart.functions.dates import month_label, to_month_index
from clinicmart.operators.grouping import aggregate_with_subtotals

SKETCH_BITS = 13


def sketch_active_patients(appointments: DataFrame) -> DataFrame:
    """Compute the attended row count and a theta sketch of patient ids per clinic and month."""
    return (
        appointments.where(
            all_not_null("patient_id", "clinic_id", "appointment_day") & is_attended()
        )
        .groupBy("clinic_id", to_month_index("appointment_day").alias("month"))
        .agg(
            count("*").alias("attended_rows"),
            theta_sketch_agg("patient_id", SKETCH_BITS).alias("patients"),
        )
        .select(
            "clinic_id",
            month_label("month").alias("yearmonth"),
            "attended_rows",
            "patients",
        )
    )


def roll_up_active_patients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients by clinic-month, clinic, month and overall. Sketches may span multiple loads."""
    return aggregate_with_subtotals(
        sketches,
        {"clinic_id": "clinic", "yearmonth": "month"},
        attended_rows=F.sum("attended_rows"),
        approx_patients=theta_sketch_estimate(theta_union_agg("patients", SKETCH_BITS)),
    )
