"""Column expressions for timestamps, dates and months, all independent of the session time zone.

Months are represented by a *month index*, ``year * 12 + month - 1``, which is cheap to group by,
subtract and enumerate. Labels such as ``2023-04`` are only formatted for the final report rows.
"""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    datediff,
    floor,
    get,
    lit,
    lpad,
    make_date,
    make_dt_interval,
    pmod,
    quarter,
    raise_error,
    regexp_replace,
    substring_index,
    weekday,
    weekofyear,
    when,
)

from clinicmart.functions.amounts import round_half_even
from clinicmart.functions.base import (
    ColumnOrName,
    as_column,
    literal_array,
    number_range,
)

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_FRACTION_PATTERN = r"(\.[0-9]{1,6})?"
_FORMAT_FIELDS = {
    "yyyy": "(?<yyyy>[0-9]{4})",
    **{field: f"(?<{field}>[0-9]{{2}})" for field in ("MM", "dd", "HH", "mm", "ss")},
    "XXX": "(?<XXX>[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])",
}
_MONTH_LABEL_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"

MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def parse_time(
    text: ColumnOrName, fractions: bool = False, formats: Sequence[str] = ()
) -> Column:
    """Parse a string as a ``timestamp_ntz`` in UTC, returning null if it is invalid.

    The standard format is a valid ``yyyy-MM-dd`` date, alone or followed by ``T`` or a space, ``HH:mm:ss``
    and an optional ``Z``. ``fractions`` also allows up to six digits of fractional seconds.

    Fallback ``formats`` are tried in order. Each requires ``yyyy``, ``MM`` and ``dd``, and may include ``HH``,
    ``mm``, ``ss``, the signed UTC offset ``XXX`` and literal characters, as in ``dd/MM/yyyy HH:mmXXX``.
    """
    text = as_column(text)
    pattern = rf"^{_DATE_PATTERN}({_TIME_PATTERN}{_FRACTION_PATTERN if fractions else ''}Z?)?\z"
    parsed = when(
        text.rlike(pattern), substring_index(text, "Z", 1).try_cast("timestamp_ntz")
    )
    return (
        coalesce(parsed, *(_parse_format(text, time_format) for time_format in formats))
        if formats
        else parsed
    )


def is_unparseable_time(text: ColumnOrName, formats: Sequence[str] = ()) -> Column:
    """Return true for non-empty strings that cannot be parsed as timestamps. The result is never null."""
    text = as_column(text)
    return coalesce(text != "", lit(False)) & parse_time(text, formats=formats).isNull()


def parse_time_strictly(
    col_name: str, fractions: bool = False, formats: Sequence[str] = ()
) -> Column:
    """Parse like :func:`parse_time`, but fail the job on invalid non-empty input, reporting the column and value."""
    text = as_column(col_name)
    parse_error = raise_error(concat(lit(f"Unreadable time in {col_name}: "), text))
    return coalesce(
        parse_time(text, fractions, formats),
        when(text != "", parse_error.cast("timestamp_ntz")),
    )


def _parse_format(text: Column, time_format: str) -> Column:
    """Rewrite to the standard format and parse. Spark's patterns would ignore the offset or use the session zone."""
    tokens = re.findall("|".join([*_FORMAT_FIELDS, "[^']"]), time_format)
    if any(
        tokens.count(field) != 1
        for field in {"yyyy", "MM", "dd"} | (_FORMAT_FIELDS.keys() & tokens)
    ):
        raise ValueError(
            f"The time format {time_format!r} needs yyyy, MM and dd, and may have no field twice"
        )
    pattern = (
        "^"
        + "".join(_FORMAT_FIELDS.get(token, re.escape(token)) for token in tokens)
        + r"\z"
    )
    fields = [
        f"${{{field}}}" if field in tokens else "00"
        for field in ("yyyy", "MM", "dd", "HH", "mm", "ss")
    ]
    timestamp = parse_time(
        regexp_replace(text, pattern, "{}-{}-{} {}:{}:{}".format(*fields))
    )
    if "XXX" in tokens:
        timestamp -= regexp_replace(text, pattern, "${XXX}").try_cast(
            "interval hour to minute"
        )
    return when(text.rlike(pattern), timestamp)


def to_calendar_date(timestamp: ColumnOrName) -> Column:
    """Cast a ``timestamp_ntz`` to a date."""
    return as_column(timestamp).cast("date")


def start_of_day(day: date) -> Column:
    """Return midnight on ``day`` as a ``timestamp_ntz``, so that comparisons support predicate pushdown."""
    return lit(day).cast("timestamp_ntz")


def epoch() -> Column:
    """Return the Unix epoch as a ``timestamp_ntz``. Subtract it from a timestamp to get an interval."""
    return start_of_day(date(1970, 1, 1))


def days_between(earlier: ColumnOrName, later: ColumnOrName) -> Column:
    """Return the difference in calendar days, ignoring the time of day."""
    return datediff(to_calendar_date(later), to_calendar_date(earlier))


def elapsed_days(earlier: ColumnOrName, later: ColumnOrName) -> Column:
    """Return the number of 24-hour periods between two timestamps, floored so that minus one hour gives -1."""
    days = days_between(earlier, later)
    return days - (as_column(earlier) + make_dt_interval(days) > as_column(later)).cast(
        "int"
    )


def booking_lead_days(
    scheduled: ColumnOrName, appointment: ColumnOrName, calendar_days: bool = False
) -> Column:
    """Return the absolute value of the floored days from booking to appointment, or 0 if either is null.

    For an appointment timestamped at midnight, booking at 09:00 that day gives 1 and at 09:00 the day
    before gives 0. ``calendar_days`` compares the dates instead, giving 0 and 1.
    """
    diff_fn = days_between if calendar_days else elapsed_days
    return coalesce(F.abs(diff_fn(scheduled, appointment)), lit(0))


def years_between(earlier: ColumnOrName, later: ColumnOrName) -> Column:
    """Return the number of 365-day years between two dates, rounded to one decimal place."""
    return round_half_even(days_between(earlier, later) / 365, 1)


def date_to_month_index(day: date) -> int:
    """Convert a Python date to a month index."""
    return day.year * 12 + day.month - 1


def to_month_index(timestamp: ColumnOrName) -> Column:
    """Convert a date or ``timestamp_ntz`` column to a month index."""
    day = to_calendar_date(timestamp)
    return F.year(day) * 12 + F.month(day) - 1


def parse_month(label: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM`` label as a month index, returning null if it is invalid."""
    label = as_column(label)
    return when(
        label.rlike(_MONTH_LABEL_PATTERN), to_month_index(label.try_cast("date"))
    )


def month_index_to_year(month_index: ColumnOrName) -> Column:
    """Return the calendar year for a month index."""
    return floor(as_column(month_index) / 12).cast("int")


def month_of_year(month_index: ColumnOrName) -> Column:
    """Return the calendar month (1-12) for a month index."""
    return (pmod(as_column(month_index), lit(12)) + 1).cast("int")


def month_start(month_index: ColumnOrName) -> Column:
    """Return the first day of the month for a month index."""
    return make_date(
        month_index_to_year(month_index), month_of_year(month_index), lit(1)
    )


def month_label(month_index: ColumnOrName) -> Column:
    """Format a month index as ``yyyy-MM``."""
    return _format_year_month(
        month_index_to_year(month_index), month_of_year(month_index)
    )


def months_in_period(start_date: date, end_date: date) -> Column:
    """Return an array of the month indexes that overlap an inclusive date range."""
    return number_range(date_to_month_index(start_date), date_to_month_index(end_date))


def calendar_parts(timestamp: ColumnOrName) -> dict[str, Column]:
    """Build the date dimension columns for dashboards. ``week`` is the ISO week; ``year`` is the calendar year."""
    day = to_calendar_date(timestamp)
    return {
        "date": day,
        "year": F.year(day),
        "month_num": F.month(day),
        "month_name": get(literal_array(MONTH_NAMES, "string"), F.month(day) - 1),
        "quarter": concat(lit("Q"), quarter(day).cast("string")),
        "yearmonth": _format_year_month(F.year(day), F.month(day)),
        "week": weekofyear(day),
        "dayofweek": get(literal_array(DAY_NAMES, "string"), weekday(day)),
    }


def _format_year_month(year: Column, month: Column) -> Column:
    return concat(
        lpad(year.cast("string"), 4, "0"), lit("-"), lpad(month.cast("string"), 2, "0")
    )
