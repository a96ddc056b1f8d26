"""Queries that train and apply the models on a folder of input tables. Models and reports go to a scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from clinicmart.periods import FIRST_DAY, HOLDOUT_MONTHS, HOLDOUT_START, LAST_DAY
from clinicmart.plans.marketing.seasonality import reports_with_baseline
from clinicmart.plans.models import (
    ad_response,
    clusters,
    demand,
    no_shows,
    recommendations,
    returns,
)
from clinicmart.runtime.scratch import scratch_folder
from clinicmart.sources.tables import read_table, read_tables


def patient_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into four segments by recency, frequency and spend."""
    return clusters.cluster_patients(read_table(spark, data_dir, "visits"))


def no_show_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the no-show risk of every booking in the six-month holdout period."""
    df = read_table(spark, data_dir, "appointments")
    return no_shows.run_no_show_model(
        df, HOLDOUT_START, scratch_folder(spark, "no-show-model")
    ).tables["no_show_risk"]


def patient_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each patient's return probability and expected active months over a six-month horizon."""
    visits, patients = read_tables(spark, data_dir, "visits", "patients")
    folder = scratch_folder(spark, "return-model")
    result = returns.run_return_model(
        visits, patients, HOLDOUT_START, HOLDOUT_MONTHS, folder
    )
    return result.tables["return_predictions"]


def next_treatment_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three treatments per patient, excluding those they have already had."""
    visits, treatments = read_tables(spark, data_dir, "visits", "treatments")
    folder = scratch_folder(spark, "recommender")
    return recommendations.run_recommender(
        visits, treatments, HOLDOUT_START, folder
    ).tables["recommendations"]


def clinic_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each clinic's monthly appointments over a six-month horizon."""
    appointments, clinics = read_tables(spark, data_dir, "appointments", "clinics")
    return demand.forecast_demand(appointments, clinics, HOLDOUT_START, HOLDOUT_MONTHS)


def ad_spend_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each channel's response to ad spend and propose a reallocation of the last six months' budget."""
    tables = read_tables(spark, data_dir, "marketing_funnel", "campaigns", "channels")
    return ad_response.model_spend_response(
        reports_with_baseline(*tables, FIRST_DAY, LAST_DAY), HOLDOUT_START
    )
