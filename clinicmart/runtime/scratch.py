"""Scratch storage for intermediate results that must survive executor loss.

Results are stored under the shared directory configured in ``spark.checkpoint.dir``, in a
per-run subdirectory that is deleted when the application exits.
"""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from clinicmart.runtime.files import Files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local sessions fall back to a temp directory."""
    sc = spark.sparkContext
    configured_dir = (spark.conf.get(SHARED_FOLDER_SETTING, None) or "").rstrip("/")
    checkpoint_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            checkpoint_dir is None
            or configured_dir.split("://")[-1] not in checkpoint_dir
        ):
            sc.setCheckpointDir(configured_dir)
        return configured_dir
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="clinicmart-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is cleaned up when the application exits."""
    return f"{_run_folder(spark, shared_folder(spark))}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block on exit, so they do not accumulate in a long-running job."""
    scope_dir = scratch_folder(spark, "scope")
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, hadoop_path = Files(spark).locate(scope_dir)
        fs.delete(hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, preserving its partitioning."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to Parquet in the shared directory and read it back, so it is computed only once.

    Unlike a checkpoint, Parquet supports column pruning and gives Spark accurate size statistics. The table is
    read with ``spark``, which defaults to the DataFrame's session.
    """
    spark = spark or df.sparkSession
    scope_dir = _scope_folder.get()
    path = f"{scope_dir}/{uuid4().hex}" if scope_dir else scratch_folder(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@cache
def _run_folder(spark: SparkSession, shared_dir: str) -> str:
    run_dir = f"{shared_dir}/clinicmart-{uuid4().hex}"
    fs, hadoop_path = Files(spark).locate(run_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return run_dir
