"""File manifest for profiling a landing zone before ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    lit,
    nullif,
    sha2,
    size,
    when,
)

from clinicmart.functions.base import all_not_null, literal_array
from clinicmart.operators.joins import join_lookup
from clinicmart.runtime.scratch import materialize
from clinicmart.schemas import EXPORT_HEADERS
from clinicmart.sources.landing import Delivery, is_csv_name, with_header

REQUIRED_HEADERS = tuple(
    header for header in EXPORT_HEADERS if header != "Neighbourhood"
)
_COUNTS = ("n_records", "short_records", "long_records")


def build_file_manifest(files: DataFrame) -> DataFrame:
    """Return one row per file: column and record counts, missing required headers and any earlier file it duplicates.

    ``files`` must have ``file_id``, ``file_name`` and ``body``. Non-CSV files are listed but not profiled.
    Duplicates are detected by the SHA-256 hash of the full body.
    """
    body = when(is_csv_name(), col("body"))
    digest = when(body != "", sha2(body, 256))
    file_metadata = materialize(
        with_header(files, body).select(
            "file_id", is_csv_name().alias("is_csv"), "header", digest.alias("digest")
        )
    )
    originals = (
        file_metadata.where(all_not_null("digest"))
        .groupBy("digest")
        .agg(F.min("file_id").alias("original"))
    )
    record_counts = (
        Delivery.from_bodies(files)
        .records()
        .groupBy("file_id")
        .agg(
            count("*").alias("n_records"),
            count_if(col("surplus") < 0).alias("short_records"),
            count_if(col("surplus") > 0).alias("long_records"),
        )
    )
    profile_columns = {
        "n_columns": size("header"),
        **{name: coalesce(name, lit(0)) for name in _COUNTS},
        "missing_columns": array_join(
            array_except(literal_array(REQUIRED_HEADERS, "string"), "header"), ","
        ),
        "copy_of": nullif(col("original"), col("file_id")),
    }
    return (
        join_lookup(file_metadata, originals, ["digest"], ["file_id"])
        .join(record_counts, "file_id", "left")
        .select(
            "file_id",
            "is_csv",
            *(
                when(col("is_csv"), expr).alias(name)
                for name, expr in profile_columns.items()
            )
        )
    )
