"""Helpers for comparing results and building small tables."""

import json
import math
from collections import Counter, defaultdict
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from clinicmart.runtime.literals import create_literal_table
from clinicmart.schemas import TABLES, get_schema_ddl

# Disable automatic broadcast joins and shuffle partition coalescing so small tables execute like large ones.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
ARROW_TYPES = {
    "array<int>": pa.list_(pa.int32()),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
DUCKDB_TYPES = {
    "BIGINT": "bigint",
    "BIGINT[]": "array<bigint>",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "INTEGER[]": "array<int>",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def open_duckdb(data_dir):
    """Open an in-memory DuckDB connection with a view for each table in the directory."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def read_stored_rows(data_dir, name):
    """Read a Parquet table as a list of dicts without Spark."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def make_table(spark, name, rows):
    """Build an input DataFrame from dicts. Missing values are null, and ``row_ord`` defaults to input order."""
    numbered_rows = (
        {"row_ord": row_ord, **row} for row_ord, row in enumerate(rows, start=1)
    )
    return create_literal_table(
        spark,
        ([row.get(column) for column in TABLES[name]] for row in numbered_rows),
        get_schema_ddl(name),
    )


def store_tables(data_dir, tables):
    """Write input tables, given as lists of dicts, as Parquet files without Spark."""
    for name, rows in tables.items():
        schema = pa.schema(
            {
                column: ARROW_TYPES[data_type]
                for column, data_type in TABLES[name].items()
            }
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema), Path(data_dir) / f"{name}.parquet"
        )
    return str(data_dir)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def counted_work(spark, log_dir):
    """Create an event log directory and yield a counter filled with ``rows_read`` and ``bytes_shuffled`` on exit."""
    log_dir.mkdir()
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for line in (log_dir / "events").read_bytes().splitlines():
        if task_metrics := json.loads(line).get("Task Metrics"):
            metrics["rows_read"] += task_metrics["Input Metrics"]["Records Read"]
            metrics["bytes_shuffled"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing doubles with a tolerance of 1e-9."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    mismatches = [
        pair for pair in zip(actual, expected, strict=True) if not _rows_equal(*pair)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[0]}"


def assert_matches_sql(df, sql, data_dir):
    expected = open_duckdb(data_dir).sql(sql)
    assert df.dtypes == [
        (name, DUCKDB_TYPES[str(dtype)])
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert_same_rows(df.collect(), expected.fetchall())


def assert_follows_weights(samples, weights):
    """Assert that each item's sampled frequency matches its weight within five standard deviations."""
    counts = Counter(samples)
    total_weight = sum(weights.values())
    probabilities = {
        item: weight / total_weight for item, weight in weights.items() if weight > 0
    } or {None: 1}
    assert set(counts) <= set(probabilities)
    for item, p in probabilities.items():
        assert (
            abs(counts[item] - len(samples) * p)
            <= 5 * math.sqrt(len(samples) * p * (1 - p)) + 3
        )


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def edit_distance(left, right):
    previous_row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        row = [i]
        for j, b in enumerate(right):
            row.append(
                min(row[-1] + 1, previous_row[j + 1] + 1, previous_row[j] + (a != b))
            )
        previous_row = row
    return previous_row[-1]


def _sort_key(row):
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return (
        exact_values,
        [value is None for value in row],
        [value for value in row if isinstance(value, float)],
    )


def _rows_equal(left, right):
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )
