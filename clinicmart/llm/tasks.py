"""Helpers for running this package's NumPy code as Spark tasks."""

import io
import zipfile
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, max_by, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import clinicmart
from clinicmart.llm.texts import CHUNK_BYTES, chunk_slices
from clinicmart.operators import joins
from clinicmart.runtime.files import Files
from clinicmart.runtime.scratch import materialize, scratch_folder
from clinicmart.session import session_settings

Batches = Iterator[pa.RecordBatch]
Columns = list[pa.Array | np.ndarray | list]

BATCH_BYTES = 8 * 2**20

_SUM_SLICES = 32
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Map each partition's Arrow batches to zero or more batches, yielded as column lists in ``schema`` order."""
    build_batch = _make_batch_builder(df, schema)
    return df.mapInArrow(lambda batches: map(build_batch, func(batches)), schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of rows containing about ``max_bytes`` of ``text`` each."""
    return map_partitions(
        df, lambda batches: map(func, iter_text_chunks(batches, max_bytes)), schema
    )


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. Groups are loaded fully into memory, so the caller must bound their size."""
    build_batch = _make_batch_builder(df, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_batches([build_batch(func(group))]), schema
    )


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    data_type: str,
    max_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to a text column in chunks of about ``max_bytes``."""
    prepare_session(spark)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in chunk_slices(texts, max_bytes)]
        )

    return arrow_udf(apply, data_type)


def iter_text_chunks(batches: Batches, max_bytes: int = CHUNK_BYTES) -> Batches:
    """Split batches into chunks containing about ``max_bytes`` of ``text`` each."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in chunk_slices(batch["text"], max_bytes)
    )


def sum_arrays(
    df: DataFrame,
    func: Callable[[Batches], Iterable[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Compute the element-wise sum of the arrays that ``func`` yields across all partitions.

    Partial sums are split into slices and aggregated by slice, so the driver collects only one array.
    """

    def sum_partition(batches: Batches) -> Iterator[Columns]:
        total = np.zeros(shape)
        for term in func(batches):
            total += term
        if total.any():
            yield [
                np.arange(_SUM_SLICES),
                [part.tobytes() for part in np.array_split(total.ravel(), _SUM_SLICES)],
            ]

    def sum_slices(batches: Batches) -> Iterator[Columns]:
        totals = defaultdict(float)
        for batch in batches:
            for index, values in zip(
                batch["slice"].to_pylist(), batch["values"], strict=True
            ):
                totals[index] += np.frombuffer(values.as_py())
        yield [list(totals), [total.tobytes() for total in totals.values()]]

    schema = "slice int, values binary"
    result = np.zeros(shape)
    slices = np.array_split(result.reshape(-1), _SUM_SLICES)
    partial_sums = map_partitions(df, sum_partition, schema).repartition("slice")
    for index, values in map_partitions(partial_sums, sum_slices, schema).collect():
        slices[index][:] = np.frombuffer(values)
    return result


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up its shuffle files to free disk space."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def skewed_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str], row_id_columns: list[str]
) -> DataFrame:
    """Inner join on keys that may be skewed in ``df``. Broadcast ``lookup_df`` if it is small, otherwise use salting."""
    if joins.estimate_size_bytes(lookup_df) <= joins.MAX_BROADCAST_BYTES:
        return df.join(broadcast(lookup_df), join_keys)
    return joins.join_lookup(df, lookup_df, join_keys, row_id_columns, "inner")


def select_documents(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``doc_id`` and ``text``, to avoid name collisions with an operator's internal columns."""
    return df.select(
        df[id_column].cast("bigint").alias("doc_id"),
        df[text_column].cast("string").alias("text"),
    )


def deduplicate_by_id(df: DataFrame, id_column: str, *order_columns: str) -> DataFrame:
    """Drop rows with a null id and keep the greatest row by ``order_columns`` for each id.

    The duplicate check reads only the id column, so full rows are not shuffled if the ids are already unique.
    """
    df = df.where(df[id_column].isNotNull())
    if df.groupBy(df[id_column].alias("id")).count().where("count > 1").count() == 0:
        return df
    max_row = max_by(struct("*"), struct(*order_columns)).alias("row")
    return df.groupBy(df[id_column].alias("id")).agg(max_row).select("row.*")


def prepare_session(spark: SparkSession) -> None:
    """Configure a session to run this package's tasks.

    Arrow batches are capped at :data:`BATCH_BYTES` unless a limit is already set. Several copies of each
    batch are held off-heap, where executor memory is limited.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    _ship_library(spark.sparkContext)


@cache
def _ship_library(sc: SparkContext) -> None:
    """Ship the library source to the executors once per context, so it does not need to be installed there."""
    package_dir = Path(clinicmart.__file__).parent
    if not package_dir.is_dir():
        return  # Imported from an archive, which spark-submit has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    spark = SparkSession.active()
    path = f"{scratch_folder(spark, 'library')}.zip"
    Files(spark).create_bytes(path, buffer.getvalue())
    sc.addPyFile(Files(spark).qualified(path))


def _make_batch_builder(
    df: DataFrame, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.RecordBatch.from_arrays(columns, schema=arrow_schema)
