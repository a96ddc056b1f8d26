"""Column expressions for monetary amounts, rates and rounding.

Amounts are stored as doubles but summed as integer cents. Integer sums are exact, so totals
do not depend on how the rows are partitioned.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit, rint, try_divide, when

from clinicmart.functions.base import ColumnOrName, as_column
from clinicmart.functions.cleaning import nan_to_null


def to_fixed_point(value: ColumnOrName, scale: int) -> Column:
    """Convert ``value`` to an integer in units of ``1 / scale``, or null if it is null, NaN or infinite."""
    return rint(nan_to_null(value) * scale).try_cast("bigint")


def cents(amount: ColumnOrName = "revenue_usd") -> Column:
    """Convert dollars to integer cents, treating missing amounts as 0."""
    return coalesce(to_fixed_point(amount, 100), lit(0))


def cents_to_dollars(amount_in_cents: ColumnOrName) -> Column:
    """Convert integer cents to dollars."""
    return as_column(amount_in_cents) / 100


def sum_or_zero(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 if there are no non-null values."""
    value = as_column(value)
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def count_rows(weight_col: str | None = None) -> Column:
    """Count rows, or sum the row counts in ``weight_col`` for pre-aggregated data."""
    return count("*") if weight_col is None else sum_or_zero(weight_col)


def sum_dollars(
    amount: ColumnOrName = "revenue_usd", where: Column | None = None
) -> Column:
    """Return the exact sum of ``amount`` over the rows matching ``where``."""
    return cents_to_dollars(sum_or_zero(cents(amount), where))


def mean_positive_dollars(amount: ColumnOrName = "revenue_usd") -> Column:
    """Return the mean of the positive amounts, or null if there are none. This excludes no-shows and refunds."""
    is_positive = cents(amount) > 0
    return safe_divide(sum_dollars(amount, is_positive), count_if(is_positive))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if ``denominator`` is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def round_half_even(value: ColumnOrName, digits: int) -> Column:
    """Round half to even as NumPy does: scale in binary floating point, round to an integer and scale back.

    Spark's ``round`` and ``bround`` use the decimal representation, so they round 1.015 to 1.02; this gives 1.01.
    """
    scale = 10**digits
    return rint(as_column(value) * scale) / scale


def percent_rate(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, rounded to one decimal place."""
    return round_half_even(safe_divide(numerator, denominator) * 100, 1)
