"""Small helpers shared by the other expression modules."""

import json
import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    from_json,
    lit,
    sequence,
    transform,
    when,
)

ColumnOrName = Column | str


def named(name: str) -> Column:
    """Reference a column by its exact name, quoting it so that dots and backticks are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return named(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with logical AND."""
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return true where all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return all_of(as_column(column).isNotNull() for column in columns)


def first_match(
    rules: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN from ordered ``(condition, value)`` rules. Null conditions are treated as false."""
    case_expr = None
    for condition, value in rules:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once and excluding ``body`` from Spark's code generation."""
    return transform(array(value), lambda x: body(x))[0]


def literal_array(values: Sequence[object], element_type: str) -> Column:
    """Build an array literal, sending all values to the JVM in a single call."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def number_range(start: Column | int, end: Column | int) -> Column:
    """Return the inclusive range as an array, or null if ``end < start``, where ``sequence`` would count down."""
    start, end = lit(start), lit(end)
    return when(start <= end, sequence(start, end))


def with_neighbours(values: ColumnOrName) -> Column:
    """Zip each array element (``value``) with its lag (``before``) and lead (``after``), null-padded at the ends."""
    values = as_column(values)
    size = F.size(values)
    lagged = F.slice(concat(array(lit(None)), values), 1, size)
    return arrays_zip(
        values.alias("value"),
        lagged.alias("before"),
        F.slice(values, 2, size).alias("after"),
    )
