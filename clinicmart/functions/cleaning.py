"""Column expressions for cleaning raw clinic values and parsing them into flags and numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nanvl,
    nullif,
    regexp_replace,
    substring_index,
    when,
)

from clinicmart.functions.base import ColumnOrName, as_column, first_match

# Validate before casting, as Spark would also accept "NaN", "Infinity", "12d" and hexadecimal floats.
_DECIMAL_PATTERN = r"^ *[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_INTEGER_PATTERN = r"^ *[+-]?[0-9]++(\.0*)? *\z"


def is_no_show(no_show: ColumnOrName = "no_show") -> Column:
    """Return true only for the exact value ``Yes``. The result is never null."""
    return as_column(no_show).eqNullSafe("Yes")


def is_attended(no_show: ColumnOrName = "no_show") -> Column:
    """Return true for any value other than ``Yes``, including null."""
    return ~is_no_show(no_show)


def to_flag(condition: ColumnOrName) -> Column:
    """Convert a condition to 1 if true and 0 if false or null, so that dashboards can sum it."""
    return as_column(condition).eqNullSafe(True).cast("int")


def replace_if_no_show(value: ColumnOrName, replacement: object = None) -> Column:
    """Return ``replacement`` for no-shows and ``value`` for attended appointments."""
    return when(is_no_show(), lit(replacement)).otherwise(as_column(value))


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, since NaN propagates through sums and sorts above all other values."""
    return nanvl(as_column(value), lit(None).cast("double"))


def clamp(
    value: ColumnOrName, low: float | None = None, high: float | None = None
) -> Column:
    """Clamp a value to optional bounds. Nulls are preserved, whereas ``greatest`` would return the bound."""
    value = as_column(value)
    rules = [] if low is None else [(value < low, low)]
    rules += [] if high is None else [(value > high, high)]
    return first_match(rules, otherwise=value)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double, or null if invalid. Allows a sign, exponent and surrounding spaces."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_whole_number(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse an integer-valued string such as ``29`` or ``29.0``, or null if invalid or out of range for the type.

    Plain digit strings are never cast through a double, so long ids do not lose precision.
    """
    text = as_column(text)
    number = text.try_cast("double")
    return first_match(
        [
            (
                text.rlike(_INTEGER_PATTERN),
                substring_index(text, ".", 1).try_cast(data_type),
            ),
            (
                text.rlike(_DECIMAL_PATTERN) & (number % 1 == 0),
                number.try_cast(data_type),
            ),
        ]
    )


def id_text(text: ColumnOrName) -> Column:
    """Normalize an id string: strip the ``.0`` that spreadsheets append to integers, and convert empty to null."""
    return nullif(regexp_replace(as_column(text), r"^([0-9]++)\.0\z", "$1"), lit(""))


def parse_truncated_int(text: ColumnOrName) -> Column:
    """Parse a decimal string and truncate toward zero, returning null if it is invalid or overflows an int."""
    return parse_number(text).try_cast("int")


def parse_boolean(text: ColumnOrName) -> Column:
    """Parse ``1`` and ``true`` (case-insensitive) as true and any other string as false. Nulls are preserved."""
    return as_column(text).rlike(r"(?i)^(1|true)\z")
