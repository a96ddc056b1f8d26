"""Copy the registry, visits and care plans, erasing patients who are past the retention period.

Erasure is applied before writing, so no output file ever contains their records, including earlier versions
and staging files. Their visits are kept with a null patient id to preserve clinic revenue totals.
"""

from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, nanvl, when

from clinicmart.functions.base import all_not_null
from clinicmart.operators.joins import join_lookup
from clinicmart.runtime.files import Files
from clinicmart.runtime.scratch import materialize, scratch_scope
from clinicmart.sources.outputs import Tables, read_back, write_table
from clinicmart.sources.tables import find_tables, read_tables

RECORD_ID_COLUMNS = {
    "patients": "patient_id",
    "visits": "visit_id",
    "care_plans": "plan_id",
}


def run_erasure(
    spark: SparkSession, input_folder: str, output_folder: str, cutoff: date
) -> Tables:
    """Write the three tables, erasing patients whose last activity is before ``cutoff``.

    Reruns are idempotent and write only the missing tables. Different inputs or a different cutoff
    require a new output folder, because overwriting the tables would leave their earlier versions behind.
    """
    files = Files(spark)
    marker_path = f"{output_folder}/_erasure"
    input_paths = find_tables(spark, input_folder, list(RECORD_ID_COLUMNS))
    fingerprint = repr((cutoff, [(path, files.stamp(path)) for path in input_paths]))
    if not files.names(output_folder):
        files.create_text(marker_path, fingerprint)
    elif not files.exists(marker_path) or files.read_text(marker_path) != fingerprint:
        raise FileExistsError(
            f"{output_folder} holds other data, which an erasure must not leave beside its copies"
        )

    tables = dict(
        zip(
            RECORD_ID_COLUMNS,
            read_tables(spark, input_folder, *RECORD_ID_COLUMNS),
            strict=True,
        )
    )
    get_lapsed_ids = cache(
        lambda: materialize(find_lapsed_patients(*tables.values(), cutoff))
    )
    with scratch_scope(spark):
        for name, df in tables.items():
            if not files.exists(f"{output_folder}/{name}.parquet"):
                write_table(
                    _erase_lapsed_rows(name, df, get_lapsed_ids()),
                    output_folder,
                    name,
                    "parquet",
                )
    return {
        name: read_back(spark, f"{output_folder}/{name}.parquet") for name in tables
    }


def find_lapsed_patients(
    patients: DataFrame, visits: DataFrame, care_plans: DataFrame, cutoff: date
) -> DataFrame:
    """Return the ids of registered patients whose latest registration, visit or plan date is before ``cutoff``.

    Patients with no dates at all are not returned.
    """
    activity = visits.select("patient_id", "visit_date").union(
        care_plans.select("patient_id", "start_date")
    )
    return (
        patients.select(
            "patient_id",
            col("first_visit_date").alias("day"),
            lit(True).alias("registered"),
        )
        .union(activity.withColumn("registered", lit(False)))
        .where(all_not_null("patient_id"))
        .groupBy("patient_id")
        .agg((bool_or("registered") & (F.max("day") < cutoff)).alias("has_lapsed"))
        .where("has_lapsed")
        .select("patient_id")
    )


def list_records(tables: Tables) -> DataFrame:
    """Return one row per table and record id, with its row count, patient id and, for visits, revenue."""

    def select_records(name: str) -> DataFrame:
        revenue = (
            nanvl("revenue_usd", lit(None))
            if name == "visits"
            else lit(None).cast("double")
        )
        record_id = col(RECORD_ID_COLUMNS[name]).cast("string").alias("record_id")
        return tables[name].select(
            lit(name).alias("table_name"),
            record_id,
            "patient_id",
            revenue.alias("revenue_usd"),
        )

    records = (
        select_records("patients")
        .union(select_records("visits"))
        .union(select_records("care_plans"))
    )
    value_aggs = (F.max(name).alias(name) for name in ("patient_id", "revenue_usd"))
    return records.groupBy("table_name", "record_id").agg(
        count("*").alias("n_rows"), *value_aggs
    )


def _erase_lapsed_rows(name: str, df: DataFrame, lapsed_ids: DataFrame) -> DataFrame:
    flagged = join_lookup(
        df,
        lapsed_ids.withColumn("_lapsed", lit(True)),
        ["patient_id"],
        [RECORD_ID_COLUMNS[name]],
    )
    is_retained = ~all_not_null("_lapsed")
    if name == "visits":
        return flagged.withColumn(
            "patient_id", when(is_retained, col("patient_id"))
        ).drop("_lapsed")
    return flagged.where(is_retained).drop("_lapsed")
