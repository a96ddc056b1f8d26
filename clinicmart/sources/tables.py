"""Read input tables stored as ``name.parquet`` or ``name.csv``, either a file or a directory of part files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    concat,
    flatten,
    lit,
    map_from_arrays,
    map_keys,
    nullif,
    raise_error,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    url_decode,
    when,
)

from clinicmart.operators.columns import rename_case_sensitive, trim_headers
from clinicmart.operators.joins import join_lookup
from clinicmart.operators.ordering import add_global_row_number
from clinicmart.runtime.files import Files, MissingInputError
from clinicmart.runtime.scratch import materialize
from clinicmart.schemas import HEADER_ALIASES, TABLE_ALIASES, ROW_ORDER, TABLES
from clinicmart.sources.csv_format import READ_OPTIONS, cast_by_name
from clinicmart.sources.landing import MAX_WHOLE_FILE_BYTES, Delivery

FORMATS = ("parquet", "csv")

_FILE_POSITION_COLUMN = "_place_in_files"
_PARTITION_FOLDER = r"([^/=]+)=([^/]*)/"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def find_tables(spark: SparkSession, folder: str, names: Sequence[str]) -> list[str]:
    """Return the path of each table, or raise an error listing all missing tables."""
    files = Files(spark)

    def resolve_path(name: str) -> str | None:
        stems = dict.fromkeys((name, TABLE_ALIASES.get(name, name)))
        return next(
            filter(
                files.exists,
                (f"{folder}/{stem}.{fmt}" for stem in stems for fmt in FORMATS),
            ),
            None,
        )

    paths = {name: resolve_path(name) for name in names}
    missing = [name for name, path in paths.items() if path is None]
    if missing:
        raise MissingInputError(
            f"Missing input tables in {folder}: {', '.join(missing)}"
        )
    return list(paths.values())


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``folder`` in the order given."""
    paths = find_tables(spark, folder, names)
    return [
        read_path(spark, path, TABLES.get(name, {}))
        for name, path in zip(names, paths, strict=True)
    ]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a single table from ``folder``."""
    return read_tables(spark, folder, name)[0]


def read_path(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str],
    max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Read ``path`` as Parquet if it ends in ``.parquet``, otherwise as CSV with the given types.

    Column names are trimmed, and export headers such as ``No-show`` are mapped to canonical names. If a
    declared row order column is missing, rows are numbered by file path and position within the file.

    Each CSV file is parsed with its own header, and ``name=value`` partition directories become columns.
    Missing fields are null. Records with extra fields fail the read; use the ingestion job for such data.
    """
    _require_path(spark, path)
    needs_order = ROW_ORDER in types
    if _is_parquet(path):
        df = _scan_parquet(spark, path, needs_order)
    else:
        df = _scan_csv(
            Delivery.from_path(spark, path, max_whole_file_bytes, pattern="*"),
            needs_order,
        )
    missing_columns = types.keys() - set(df.columns)
    df = rename_case_sensitive(
        df,
        {
            header: name
            for header, name in HEADER_ALIASES.items()
            if name in missing_columns
        },
    )
    return df if _is_parquet(path) else cast_by_name(df, types, time_formats)


def read_materialized(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str],
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Read a table with :func:`read_path`, eagerly materializing CSV so that repeated scans do not reparse it."""
    df = read_path(spark, path, types, time_formats=time_formats)
    return df if _is_parquet(path) else materialize(df)


def read_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read a table with no declared schema, for profiling. CSV schema inference costs an extra pass."""
    _require_path(spark, path)
    if _is_parquet(path):
        return spark.read.parquet(path)
    return materialize(spark.read.options(**READ_OPTIONS).csv(path, inferSchema=True))


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _require_path(spark: SparkSession, path: str) -> None:
    if not Files(spark).exists(path):
        raise MissingInputError(f"Input not found: {path}")


def _scan_parquet(spark: SparkSession, path: str, needs_order: bool) -> DataFrame:
    df = spark.read.parquet(path)
    if not needs_order or ROW_ORDER in trim_headers(df).columns:
        return trim_headers(df)
    indexed_df = df.withColumn(
        _FILE_POSITION_COLUMN, struct("_metadata.file_path", "_metadata.row_index")
    )
    return add_global_row_number(
        trim_headers(indexed_df), [_FILE_POSITION_COLUMN], ROW_ORDER
    ).drop(_FILE_POSITION_COLUMN)


def _scan_csv(delivery: Delivery, needs_order: bool) -> DataFrame:
    """Read all fields as strings. Row numbers are derived from per-file record counts to avoid a sort."""
    parse_error = raise_error(
        concat(lit("More fields than headers in the record "), "overlong_record")
    )
    records = delivery.bind({}, keep_empty_text=True)
    records = records.where(
        when(col("overlong_record").isNull(), True).otherwise(parse_error)
    )
    field_names = records.schema["fields"].dataType.names
    columns = [col("fields.*")]

    keys, values = (
        regexp_extract_all("file_name", lit(_PARTITION_FOLDER), group)
        for group in (1, 2)
    )
    partitions_df = delivery.files.select(
        "file_id", map_from_arrays(keys, values).alias("folders")
    )
    partition_keys = partitions_df.agg(
        array_distinct(flatten(sort_array(collect_set(map_keys("folders")))))
    )
    if partition_columns := [
        name for name in partition_keys.first()[0] if name not in field_names
    ]:
        records = join_lookup(
            records, materialize(partitions_df), ["file_id"], ["record_no"]
        )
        for name in partition_columns:
            escaped = replace(
                nullif(col("folders")[name], lit(_NULL_PARTITION)), lit("+"), lit("%2B")
            )
            columns.append(url_decode(escaped).alias(name))
    if needs_order and ROW_ORDER not in field_names:
        records = join_lookup(
            records, delivery.records_before(), ["file_id"], ["record_no"]
        )
        columns.append((col("before") + col("record_no")).alias(ROW_ORDER))
    return records.select(*columns)
