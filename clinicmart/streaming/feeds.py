"""File stream sources, and helpers that replay a stored table as a stream for backfills."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clinicmart.runtime.files import Files
from clinicmart.runtime.scratch import scratch_folder

_DELIVERY = "delivery"


def read_feed(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving under a folder as a stream.

    Each micro-batch contains all new files, capped at roughly ``max_batch_bytes`` if set.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxBytesPerTrigger", max_batch_bytes)
        if max_batch_bytes
        else reader
    ).parquet(folder)


def delivery_by_range(column: str, boundaries: Sequence[object]) -> Column:
    """Assign delivery numbers by ranges of a column. Each boundary is the next delivery's inclusive lower bound."""
    return sum(
        ((col(column) >= boundary).cast("int") for boundary in boundaries), lit(0)
    )


def delivery_round_robin(num_deliveries: int) -> Column:
    """Assign delivery numbers round-robin to the rows of a file scan."""
    return monotonically_increasing_id() % num_deliveries


class ReplayedTable:
    """A stored table split into numbered deliveries that are moved into a stream's source folder one at a time."""

    def __init__(self, df: DataFrame, delivery_expr: Column):
        spark = df.sparkSession
        self._files = Files(spark)
        self._folder = scratch_folder(spark, "replay")
        df.withColumn(_DELIVERY, delivery_expr).write.partitionBy(_DELIVERY).parquet(
            f"{self._folder}/waiting"
        )
        partition_names = (
            name
            for name in self._files.names(f"{self._folder}/waiting")
            if name.startswith(_DELIVERY)
        )
        self.waiting = sorted(
            partition_names, key=lambda name: int(name.partition("=")[2])
        )
        self._files.make_folder(f"{self._folder}/feed")
        if not self.waiting:
            # Deliver an empty table too, so that the job runs a batch and creates its output.
            df.write.parquet(f"{self._folder}/feed/empty")
        self.stream = read_feed(spark, f"{self._folder}/feed", df.schema)

    def deliver_next(self) -> None:
        """Move the next pending delivery, if any, into the source folder with a single rename."""
        if self.waiting:
            name = self.waiting.pop(0)
            self._files.rename(
                f"{self._folder}/waiting/{name}",
                f"{self._folder}/feed/{name.replace('=', '-')}",
            )


def replay(start_query: Callable[[], StreamingQuery], *tables: ReplayedTable) -> None:
    """Simulate scheduled runs: after each delivery, start the query and wait for it to process the available data."""
    for _ in range(max(1, *(len(table.waiting) for table in tables))):
        for table in tables:
            table.deliver_next()
        start_query().awaitTermination()
