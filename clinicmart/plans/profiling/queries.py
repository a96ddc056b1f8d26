"""Query entry points that profile the logs in a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from clinicmart.plans.profiling import approximate
from clinicmart.runtime.scratch import scratch_folder
from clinicmart.sources.tables import read_table

MEASURED_COLUMNS = (
    "patient_id",
    "appointment_id",
    "age",
    "revenue_usd",
    "satisfaction_score",
    "booking_lead_days",
)
KEY_COLUMNS = ("patient_id", "email", "neighbourhood", "clinic_id", "treatment_id")


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles and distinct counts for the appointment log's numeric columns."""
    return approximate.profile_numeric_columns(
        read_table(spark, data_dir, "appointments"), MEASURED_COLUMNS
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters, such as shared accounts, in the appointment log's key columns."""
    return approximate.find_frequent_values(
        read_table(spark, data_dir, "appointments"), KEY_COLUMNS
    )
