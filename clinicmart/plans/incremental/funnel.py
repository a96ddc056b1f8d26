"""An incrementally maintained monthly funnel over the latest version of each appointment.

The store also tracks each appointment's contribution to the funnel. A load adds the contribution
of each new latest version and subtracts that of the version it supersedes, so a correction
can move an appointment between groups and months.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from clinicmart.functions.amounts import cents, cents_to_dollars
from clinicmart.functions.base import all_of, all_not_null, first_match
from clinicmart.functions.cleaning import to_flag, is_attended
from clinicmart.functions.dates import month_label, to_month_index
from clinicmart.operators.grouping import get_latest_versions, split_by_key_uniqueness
from clinicmart.plans.incremental.appointments import IDS_PER_PART
from clinicmart.plans.marts.funnel import FUNNEL_LABELS
from clinicmart.runtime.scratch import materialize
from clinicmart.schemas import ROW_ORDER
from clinicmart.sources.store import StoreState, TableStore, collect_partition_names

FUNNEL_TABLE = "funnel"
CONTRIBUTIONS_TABLE = "contributions"

_GRAIN_COLUMNS = ("month", *FUNNEL_LABELS)
_COUNTS = ("total_leads", "new_patients", "attended")
_MEASURES = (*_COUNTS, "revenue_cents")


def refresh_funnel(
    store: TableStore,
    load_id: str,
    load_df: DataFrame,
    ids_per_part: int = IDS_PER_PART,
) -> bool:
    """Apply a load, rewriting only the month partitions whose measures change. Empty groups are removed."""

    def apply_load(state: StoreState) -> None:
        incoming_df = _compute_contributions(load_df)
        partition = state.range_part("appointment_id", ids_per_part)
        affected_partitions = collect_partition_names(incoming_df, partition)
        contribution = struct(*_GRAIN_COLUMNS, *_MEASURES)
        existing_df = state.read(
            CONTRIBUTIONS_TABLE, affected_partitions, like=incoming_df
        ).withColumn("old", contribution)
        versions = existing_df.unionByName(incoming_df, allowMissingColumns=True)
        unique_df, duplicates_df, _ = split_by_key_uniqueness(
            versions, "appointment_id"
        )
        latest_df = materialize(
            get_latest_versions(duplicates_df, "appointment_id", old=F.max("old"))
        )
        state.replace(
            CONTRIBUTIONS_TABLE,
            latest_df.drop("old"),
            partition,
            affected_partitions,
            scanned=unique_df.drop("old"),
        )

        current_df = latest_df.unionByName(unique_df)
        changed_df = current_df.select("old", contribution.alias("new")).where(
            ~col("new").eqNullSafe(col("old"))
        )
        unpivoted_df = changed_df.unpivot(
            [], ["old", "new"], "side", "contribution"
        ).select("side", "contribution.*")
        sign = when(col("side") == "new", 1).otherwise(-1)
        deltas = _sum_contributions(
            unpivoted_df.where(all_not_null(*_GRAIN_COLUMNS)).withColumns(
                {name: sign * col(name) for name in _MEASURES}
            )
        )
        state.merge(
            FUNNEL_TABLE,
            deltas,
            month_label("month"),
            lambda old, new: _sum_contributions(old.unionByName(new)),
        )

    return store.apply(load_id, apply_load)


def read_funnel(store: TableStore) -> DataFrame:
    """Read the monthly funnel from the store."""
    return _format_funnel(store.read(FUNNEL_TABLE))


def funnel_changes(store: TableStore) -> DataFrame:
    """Return every funnel row present before or after the last load, with its current measures and change type."""
    current_df = store.read(FUNNEL_TABLE)
    previous_df = (
        store.state(changes_ago=1)
        .read(FUNNEL_TABLE, like=current_df)
        .select(*_GRAIN_COLUMNS, struct(*_MEASURES).alias("old"))
    )
    change_type = first_match(
        [
            (col("old").isNull(), "inserted"),
            (col("total_leads").isNull(), "deleted"),
            (col("old") != struct(*_MEASURES), "updated"),
        ],
        otherwise="unchanged",
    )
    diff_df = current_df.join(previous_df, list(_GRAIN_COLUMNS), "full").withColumn(
        "change_type", change_type
    )
    return _format_funnel(diff_df.fillna(0, _MEASURES), "change_type")


def _compute_contributions(load_df: DataFrame) -> DataFrame:
    return load_df.where(all_not_null("appointment_id")).select(
        "appointment_id",
        ROW_ORDER,
        to_month_index("appointment_day").alias("month"),
        *FUNNEL_LABELS,
        lit(1).alias("total_leads"),
        to_flag("is_first_visit").alias("new_patients"),
        to_flag(is_attended()).alias("attended"),
        cents().alias("revenue_cents"),
    )


def _sum_contributions(contributions: DataFrame) -> DataFrame:
    totals = contributions.groupBy(*_GRAIN_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in _MEASURES)
    )
    return totals.where(~all_of(col(name) == 0 for name in _MEASURES))


def _format_funnel(funnel_df: DataFrame, *extra_columns: str) -> DataFrame:
    return funnel_df.select(
        month_label("month").alias("yearmonth"),
        *FUNNEL_LABELS,
        *_COUNTS,
        cents_to_dollars("revenue_cents").alias("total_revenue"),
        *extra_columns,
    )
