"""CSV dialect options and conversions between strings and declared types for well-formed tables."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, from_json, to_json
from pyspark.sql.types import ArrayType, StructField, TimestampNTZType

from clinicmart.functions.base import let, named
from clinicmart.functions.cleaning import (
    id_text,
    parse_boolean,
    parse_number,
    parse_truncated_int,
    parse_whole_number,
)
from clinicmart.functions.dates import to_calendar_date, parse_time, parse_time_strictly
from clinicmart.schemas import ID_COLUMNS, TRUNCATED_COLUMNS

# Nulls are written as empty fields and empty strings as "". Whitespace is preserved.
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark applies nullValue even to quoted fields, so it must not be the empty string.
READ_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "nullValue": "\uffff"}
# Pseudo-type for ID columns that may contain arbitrary strings.
ANY_ID = "id"


def cast_by_name(
    raw_df: DataFrame, types: Mapping[str, str], time_formats: Sequence[str] = ()
) -> DataFrame:
    """Cast string columns to their declared types, leaving undeclared columns unchanged.

    Unparseable values become null, except timestamps, which fail the job because a row with a null
    timestamp would be silently dropped from monthly aggregates. Nulling IDs would merge distinct people,
    so ID columns are validated first and remain strings unless every value is an integer.
    """
    if id_columns := [
        name
        for name in ID_COLUMNS
        if name in raw_df.columns and types.get(name) == "bigint"
    ]:
        invalid = raw_df.agg(
            *(
                count_if((named(name) != "") & parse_whole_number(name).isNull())
                for name in id_columns
            )
        )
        types = {
            **types,
            **{
                name: ANY_ID
                for name, count in zip(id_columns, invalid.first(), strict=True)
                if count
            },
        }

    def cast_column(name: str) -> Column:
        if types.get(name) == "timestamp_ntz":
            return parse_time_strictly(name, fractions=True, formats=time_formats)
        return parse_field(name, named(name), types)

    return raw_df.select(*(cast_column(name).alias(name) for name in raw_df.columns))


def parse_field(name: str, raw_value: Column, types: Mapping[str, str]) -> Column:
    """Parse a string as the declared type of column ``name``, returning null if parsing fails."""
    data_type = types.get(name, "string")
    if data_type == "string":
        return raw_value
    parsers = {
        ANY_ID: id_text,
        "bigint": parse_whole_number,
        "int": (
            parse_truncated_int
            if name in TRUNCATED_COLUMNS
            else partial(parse_whole_number, data_type="int")
        ),
        "double": parse_number,
        "boolean": parse_boolean,
        "timestamp_ntz": parse_time,
        "date": lambda value: to_calendar_date(parse_time(value)),
    }
    # Inlining every parser of a wide table would generate a method too large for the JVM to compile.
    return let(raw_value, parsers.get(data_type, partial(from_json, schema=data_type)))


def as_csv_value(field: StructField) -> Column:
    """Serialize a column for CSV: arrays as JSON, and timestamps without trailing fractional zeros."""
    value = named(field.name)
    if isinstance(field.dataType, ArrayType):
        return to_json(value).alias(field.name)
    return (
        value.cast("string") if isinstance(field.dataType, TimestampNTZType) else value
    )


def from_csv_value(field: StructField) -> Column:
    """Deserialize a CSV column written by this library. The exact inverse of :func:`as_csv_value`."""
    value = named(field.name)
    if isinstance(field.dataType, ArrayType):
        return from_json(value, field.dataType).alias(field.name)
    return value.cast(field.dataType)
