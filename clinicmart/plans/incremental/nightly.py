"""The job that merges a nightly load into all incremental tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from clinicmart.plans.incremental.appointments import CURRENT_TABLE, merge_appointments
from clinicmart.plans.incremental.funnel import (
    funnel_changes,
    read_funnel,
    refresh_funnel,
)
from clinicmart.plans.incremental.patients import (
    merge_patient_totals,
    read_patient_totals,
)
from clinicmart.sources.outputs import JobResult, table_manifest
from clinicmart.sources.store import TableStore


def merge_nightly_load(load_df: DataFrame, load_id: str, folder: str) -> JobResult:
    """Merge a load into the three stores under a folder. Rerunning after a failure updates the remaining stores."""
    spark = load_df.sparkSession
    current_store, totals_store, funnel_store = (
        TableStore(spark, f"{folder}/{name}")
        for name in ("current", "totals", "funnel")
    )
    merge_appointments(current_store, load_id, load_df)
    merge_patient_totals(totals_store, load_id, load_df)
    refresh_funnel(funnel_store, load_id, load_df)

    tables = {
        "appointments": current_store.read(CURRENT_TABLE),
        "patient_totals": read_patient_totals(totals_store),
        "funnel": read_funnel(funnel_store),
    }
    change_counts = (
        funnel_changes(funnel_store)
        .groupBy("change_type")
        .agg(count("*").alias("cells"))
    )
    return JobResult(
        tables, {"manifest": table_manifest(tables), "funnel_changes": change_counts}
    )
