"""Marketing planning and reporting queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from clinicmart.periods import FIRST_DAY, LAST_DAY
from clinicmart.plans.marketing import attribution, planning, results, seasonality
from clinicmart.sources.tables import read_table, read_tables


def project_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project leads, consultations, new patients and spend per campaign, month and channel."""
    return planning.plan_funnel(
        *read_tables(spark, data_dir, "campaigns", "channels"), LAST_DAY
    )


def planning_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported totals for every combination of month, clinic and channel."""
    return planning.build_reporting_grid(
        *read_tables(spark, data_dir, "clinics", "channels", "marketing_funnel"),
        FIRST_DAY,
        LAST_DAY
    )


def plan_versus_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned and actual leads and spend per campaign and month."""
    return planning.compare_with_plan(
        project_funnel(spark, data_dir), read_table(spark, data_dir, "marketing_funnel")
    )


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel conversion rates and cost per new patient, with all subtotals."""
    return results.conversion_rates(read_table(spark, data_dir, "marketing_funnel"))


def channel_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's monthly spend with the first-year revenue of the patients it acquired."""
    tables = read_tables(
        spark, data_dir, "channels", "marketing_funnel", "patients", "visits"
    )
    return results.compute_payback(*tables, FIRST_DAY, LAST_DAY)


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per channel under first-touch, last-touch and linear attribution."""
    return attribution.attribute_revenue(read_table(spark, data_dir, "appointments"))


def fit_season_and_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's seasonal factors and annual growth from reported leads."""
    tables = read_tables(spark, data_dir, "marketing_funnel", "campaigns", "channels")
    return seasonality.fit_seasonality(*tables, FIRST_DAY, LAST_DAY)
