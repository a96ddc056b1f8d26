"""Incremental upserts that maintain the latest version of each appointment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from clinicmart.functions.base import all_not_null
from clinicmart.operators.columns import replace_nans_with_nulls
from clinicmart.operators.grouping import get_latest_versions, split_by_key_uniqueness
from clinicmart.sources.store import StoreState, TableStore, collect_partition_names

CURRENT_TABLE = "appointments"
QUARANTINE_TABLE = "quarantine"
IDS_PER_PART = 2**22


def merge_appointments(
    store: TableStore,
    load_id: str,
    load_df: DataFrame,
    ids_per_part: int = IDS_PER_PART,
) -> bool:
    """Upsert a load's appointments and quarantine rows with a null appointment id.

    The last version in log order replaces the entire row, so load order does not matter.
    Only affected id-range partitions are rewritten. A load may add new columns. Idempotency is based
    on ``load_id``: the same rows under a new id count as additional ``versions``.
    """

    def apply_load(state: StoreState) -> None:
        valid_df = replace_nans_with_nulls(
            load_df.where(all_not_null("appointment_id"))
        )
        incoming_df = valid_df.withColumns(
            {"versions": lit(1), "first_loaded_on": col("loaded_on")}
        )
        partition = state.range_part("appointment_id", ids_per_part)
        affected_partitions = (
            collect_partition_names(incoming_df, partition)
            if state.parts(CURRENT_TABLE)
            else []
        )
        versions = state.read(
            CURRENT_TABLE, affected_partitions, like=incoming_df
        ).unionByName(incoming_df, allowMissingColumns=True)
        unique_df, duplicates_df, counts = split_by_key_uniqueness(
            versions, "appointment_id", partition
        )
        aggs = {
            "versions": F.sum("versions"),
            "first_loaded_on": F.min("first_loaded_on"),
        }
        state.replace(
            CURRENT_TABLE,
            get_latest_versions(duplicates_df, "appointment_id", **aggs),
            partition,
            affected_partitions,
            unique_df,
            counts,
        )
        state.append(QUARANTINE_TABLE, load_df.where(~all_not_null("appointment_id")))

    return store.apply(load_id, apply_load)
