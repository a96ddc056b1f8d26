"""Ingestion queries for a landing zone stored as the ``export_files`` table, one row per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clinicmart.functions.cleaning import to_flag, is_no_show
from clinicmart.plans.ingestion import manifest, mart_exports
from clinicmart.runtime.scratch import scratch_folder
from clinicmart.sources.landing import Delivery
from clinicmart.sources.tables import read_table


def export_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each export file with its column and record counts, missing headers and any file it duplicates."""
    return manifest.build_file_manifest(read_table(spark, data_dir, "export_files"))


def _read_delivery(spark: SparkSession, data_dir: str, folder: str) -> Delivery:
    return Delivery.from_bodies(
        read_table(spark, data_dir, "export_files").where(col("folder") == folder)
    )
