"""Exactly-once streaming sinks.

With a trigger ``interval`` such as ``"5 minutes"``, a query keeps running. Without one, it processes
the available data and stops.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clinicmart.runtime.files import Files
from clinicmart.runtime.scratch import materialize, scratch_scope
from clinicmart.session import session_settings
from clinicmart.sources.outputs import read_back, save_schema
from clinicmart.sources.store import StoreState, TableStore

_APPEND_TABLE_NAME = "rows.parquet"
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STATE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"

# Without a watermark, state grows unbounded and Spark's default in-memory state store would soon fill the heap.
ROCKSDB_STATE_SETTINGS = {
    _STATE_PROVIDER_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "1024",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_appending(
    stream_df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    interval: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet table. The sink's metadata log hides files from uncommitted batches.

    Each batch is first rebalanced by ``partition_by`` to avoid every task writing a file to every partition.
    """
    path = f"{folder}/{_APPEND_TABLE_NAME}"
    save_schema(Files(stream_df.sparkSession), path, stream_df.schema)
    rebalanced_df = (
        stream_df.hint("rebalance", *partition_by) if partition_by else stream_df
    )
    writer = (
        rebalanced_df.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", path)
    )
    return _start_stream(stream_df.sparkSession, writer, folder, interval)


def read_appended(spark: SparkSession, folder: str) -> DataFrame:
    """Read the committed batches of a table written by :func:`start_appending`."""
    return read_back(spark, f"{folder}/{_APPEND_TABLE_NAME}")


def start_updating(
    stream_df: DataFrame,
    store: TableStore,
    update_fn: Callable[[StoreState, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Apply ``update_fn`` to a store for each micro-batch. The store skips committed batches replayed after a restart."""

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            # A stateful batch must be read exactly once, even if the store will skip it.
            materialized_df = materialize(batch_df, store.spark)
            store.apply(
                f"batch {batch_id}",
                lambda state: update_fn(state, materialized_df),
                forget_earlier=True,
            )

    writer = stream_df.writeStream.outputMode("update").foreachBatch(apply_batch)
    return _start_stream(stream_df.sparkSession, writer, store.folder, interval)


def _start_stream(
    spark: SparkSession, writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query, using RocksDB for state unless the session has a non-default state store provider.

    A query copies the session's settings on start, so the originals can be restored immediately.
    """
    settings = (
        dict(ROCKSDB_STATE_SETTINGS)
        if "HDFSBacked" in spark.conf.get(_STATE_PROVIDER_SETTING)
        else {}
    )
    if spark.sparkContext.master.startswith("local"):
        # Each partition opens its own state stores, so in local mode more partitions than cores only add overhead.
        settings[_SHUFFLE_PARTITIONS_SETTING] = str(
            min(
                int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)),
                spark.sparkContext.defaultParallelism,
            )
        )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with session_settings(spark, settings):
        return (
            writer.option("checkpointLocation", f"{folder}/_progress")
            .trigger(**trigger)
            .start()
        )
