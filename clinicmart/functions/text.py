"""String expressions for labels, email addresses and keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    greatest,
    length,
    lit,
    lower,
    lpad,
    nullif,
    regexp_replace,
    substr,
    substring,
    trim,
    upper,
)

from clinicmart.functions.base import ColumnOrName, as_column


def capitalize(text: ColumnOrName) -> Column:
    """Upper-case the first character and lower-case the rest; ``initcap`` would do so for every word."""
    text = as_column(text)
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))


def normalize(text: ColumnOrName) -> Column:
    """Trim and lower-case a string for matching, preserving accents. Return null if the result is empty."""
    return nullif(lower(trim(as_column(text))), lit(""))


def without_spaces(text: ColumnOrName) -> Column:
    """Remove all Unicode whitespace from a string."""
    return regexp_replace(as_column(text), r"(?U)\s", "")


def compose_email(
    first_name: ColumnOrName,
    last_name: ColumnOrName,
    number: Column,
    domain: ColumnOrName,
) -> Column:
    """Build an email address like ``first.last123@domain``, returning null if any part is null."""
    local_part = (
        lower(as_column(first_name)),
        lit("."),
        lower(as_column(last_name)),
        number.cast("string"),
    )
    return concat(*local_part, lit("@"), as_column(domain))


def surrogate_key(prefix: str, number: ColumnOrName, width: int) -> Column:
    """Build a key from ``prefix`` and ``number``, zero-padded to at least ``width`` digits and never truncated."""
    digits = as_column(number).cast("string")
    return concat(
        lit(prefix), lpad(digits, greatest(length(digits), lit(width)), lit("0"))
    )
