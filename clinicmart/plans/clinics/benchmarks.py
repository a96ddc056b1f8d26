"""Benchmarks of each clinic against its peers in the same tier."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, rank, when

from clinicmart.functions.amounts import cents, cents_to_dollars, safe_divide
from clinicmart.functions.base import all_not_null
from clinicmart.functions.cleaning import is_attended
from clinicmart.functions.dates import to_calendar_date
from clinicmart.operators.joins import broadcast_if_small
from clinicmart.operators.quantiles import exact_quantiles


def benchmark_clinics(appointments: DataFrame, clinics: DataFrame) -> DataFrame:
    """Compute attendance, repeat patients, median bill and revenue for each clinic in ``clinics`` with appointments."""
    valid_appointments = appointments.where(all_not_null("clinic_id"))
    attended_day = when(is_attended(), to_calendar_date("appointment_day"))
    per_patient = valid_appointments.groupBy("clinic_id", "patient_id").agg(
        count("*").alias("booked"),
        count_if(is_attended()).alias("attended"),
        (F.min(attended_day) < F.max(attended_day)).alias("came_back"),
        F.sum(cents()).alias("cents"),
    )
    totals = per_patient.groupBy("clinic_id").agg(
        count_if(all_not_null("patient_id") & (col("attended") > 0)).alias("patients"),
        count_if(all_not_null("patient_id") & col("came_back")).alias(
            "repeat_patients"
        ),
        *(F.sum(name).alias(name) for name in ("booked", "attended", "cents")),
    )
    bills = valid_appointments.where(is_attended() & (cents() > 0)).select(
        "clinic_id", cents().alias("bill")
    )
    medians = exact_quantiles(bills, ["clinic_id"], "bill", {"median": 0.5})

    tier_window = Window.partitionBy("tier")
    return (
        totals.join(
            broadcast_if_small(clinics.select("clinic_id", "tier")), "clinic_id"
        )
        .join(medians, "clinic_id", "left")
        .select(
            "clinic_id",
            "tier",
            "patients",
            "repeat_patients",
            safe_divide("attended", "booked").alias("show_up_rate"),
            safe_divide(
                F.sum("attended").over(tier_window), F.sum("booked").over(tier_window)
            ).alias("tier_show_up_rate"),
            cents_to_dollars("median").alias("median_bill"),
            cents_to_dollars("cents").alias("revenue"),
            rank().over(tier_window.orderBy(desc("cents"))).alias("tier_rank"),
        )
    )
