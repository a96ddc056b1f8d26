"""Chair utilization per clinic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, make_dt_interval, struct

from clinicmart.functions.amounts import sum_or_zero
from clinicmart.functions.base import all_not_null
from clinicmart.functions.dates import to_calendar_date
from clinicmart.operators.grouping import get_latest_versions
from clinicmart.operators.joins import broadcast_if_small
from clinicmart.schemas import ROW_ORDER


def compute_chair_utilization(
    appointments: DataFrame, treatments: DataFrame, clinics: DataFrame
) -> DataFrame:
    """Compute booked minutes and peak concurrent appointments per clinic and day.

    Only the latest version of each appointment is used. Midnight timestamps mean the time is unknown and
    are excluded. Start and end events are netted per timestamp before the running sum, so back-to-back
    appointments do not overlap and each day's window has one row per distinct timestamp, not per appointment.
    """
    versions = appointments.where(all_not_null("appointment_id")).select(
        "appointment_id",
        ROW_ORDER,
        "clinic_id",
        "treatment_id",
        col("appointment_day").alias("starts"),
    )
    durations = treatments.where(col("duration_min") > 0).select(
        "treatment_id", "duration_min"
    )
    slots = (
        get_latest_versions(versions, "appointment_id")
        .join(broadcast_if_small(durations), "treatment_id")
        .withColumns(
            {
                "appt_date": to_calendar_date("starts"),
                "ends": col("starts") + make_dt_interval(mins="duration_min"),
            }
        )
        .where(col("starts") != col("appt_date").cast("timestamp_ntz"))
    )

    day_keys = ["clinic_id", "appt_date"]
    cumulative_window = Window.partitionBy(*day_keys).orderBy("instant")
    is_start = col("event") == "starts"
    occupancy = (
        slots.unpivot(
            [*day_keys, "duration_min"], ["starts", "ends"], "event", "instant"
        )
        .groupBy(*day_keys, "instant")
        .agg(
            count_if(is_start).alias("started"),
            count_if(~is_start).alias("ended"),
            sum_or_zero("duration_min", is_start).alias("minutes"),
        )
        .withColumn(
            "in_use", F.sum(col("started") - col("ended")).over(cumulative_window)
        )
    )
    daily = occupancy.groupBy(*day_keys).agg(
        F.sum("started").alias("appointments"),
        F.sum("minutes").alias("booked_minutes"),
        F.max("in_use").alias("peak_chairs"),
        F.min(struct(-col("in_use"), "instant"))["instant"].alias("peak_at"),
    )
    return (
        daily.join(
            broadcast_if_small(clinics.select("clinic_id", "capacity_chairs")),
            "clinic_id",
        )
        .withColumn("over_capacity", col("peak_chairs") > col("capacity_chairs"))
        .drop("capacity_chairs")
    )
