"""Flag first visits and track each patient's running no-show history from the raw log stream.

A stateful operator would sort all of a batch's rows for a hot key, such as a shared account, in one task.
Instead, row numbers are computed across the cluster and offset by the patient's latest history record.
The history is hash-partitioned by patient, so a batch reads and rewrites only the affected partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, format_string, raise_error, when
from pyspark.sql.streaming import StreamingQuery

from clinicmart.functions.cleaning import to_flag, is_no_show
from clinicmart.operators.grouping import get_latest_versions
from clinicmart.operators.joins import join_lookup
from clinicmart.operators.ordering import (
    OrderedRows,
    last_non_null,
    row_number,
    running_sum,
)
from clinicmart.runtime.literals import create_literal_table
from clinicmart.runtime.scratch import materialize
from clinicmart.schemas import ROW_ORDER
from clinicmart.sources.store import StoreState, TableStore, collect_partition_names
from clinicmart.streaming.sinks import start_updating

FLAGGED_ROWS = "flagged_rows"
HISTORY = "patient_history"

_HISTORY_SCHEMA = (
    "patient_id bigint, row_ord bigint, visits bigint, no_shows bigint, streak bigint"
)


def start_first_visits(
    raw_log: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends each log row with the patient's history as of that row.

    Batches must cover ascending ranges of the row order. An out-of-order batch fails the job, because
    it would invalidate rows that were already appended.
    """
    attendance = raw_log.select(
        ROW_ORDER, "patient_id", to_flag(is_no_show()).alias("missed")
    )
    return start_updating(attendance, store, flag_batch, interval)


def flag_batch(state: StoreState, batch_df: DataFrame) -> None:
    """Flag a micro-batch of ``row_ord``, ``patient_id`` and ``missed`` rows. Null ids count as one patient."""
    partition_expr = state.hash_part("patient_id")
    affected_partitions = collect_partition_names(batch_df, partition_expr)
    history = state.read(
        HISTORY,
        affected_partitions,
        like=create_literal_table(batch_df.sparkSession, [], _HISTORY_SCHEMA),
    )
    with_history = materialize(
        join_lookup(
            batch_df,
            history.withColumnRenamed(ROW_ORDER, "last_row"),
            ["patient_id"],
            [ROW_ORDER],
        )
    )
    numbered = (
        OrderedRows.of(with_history, ["patient_id"], [ROW_ORDER])
        .add(place=row_number(), missed_so_far=running_sum("missed"))
        .add(last_attended=last_non_null(when(col("missed") == 0, col("place"))))
        .rows()
    )
    out_of_order_error = raise_error(
        format_string(
            "Row %d arrived after row %d of its patient", ROW_ORDER, "last_row"
        )
    )
    visit_no = when(col(ROW_ORDER) <= col("last_row"), out_of_order_error).otherwise(
        col("visits") + col("place")
    )
    flagged = numbered.fillna(0, ["visits", "no_shows", "streak"]).select(
        ROW_ORDER,
        "patient_id",
        visit_no.alias("visit_no"),
        (visit_no == 1).alias("is_first_visit"),
        (col("no_shows") + col("missed_so_far") - col("missed")).alias(
            "prior_no_shows"
        ),
        (col("place") - coalesce("last_attended", -col("streak"))).alias(
            "no_show_streak"
        ),
    )

    history_updates = state.append(FLAGGED_ROWS, flagged).select(
        "patient_id",
        ROW_ORDER,
        col("visit_no").alias("visits"),
        (col("prior_no_shows") + to_flag(col("no_show_streak") > 0)).alias("no_shows"),
        col("no_show_streak").alias("streak"),
    )
    state.replace(
        HISTORY,
        get_latest_versions(history.unionByName(history_updates), "patient_id"),
        partition_expr,
        affected_partitions,
    )
