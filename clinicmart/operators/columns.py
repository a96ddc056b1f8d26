"""Operators for validating, renaming and reshaping DataFrame columns."""

import warnings
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, stack, struct

from clinicmart.functions.base import alias_columns
from clinicmart.functions.cleaning import nan_to_null


class MissingColumnsError(ValueError):
    """Raised when required columns are missing."""


class MissingColumnWarning(UserWarning):
    """Issued when a missing optional column is filled with nulls."""


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from column names, preserving case."""
    trimmed_names = [name.strip() for name in df.columns]
    return df if trimmed_names == df.columns else df.toDF(*trimmed_names)


def rename_case_sensitive(
    df: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Rename columns using case-sensitive matching; ``withColumnsRenamed`` ignores case."""
    new_names = [column_mapping.get(name, name) for name in df.columns]
    return df if new_names == df.columns else df.toDF(*new_names)


def require_columns(
    df: DataFrame, required_columns: Iterable[str], description: str
) -> None:
    """Raise :class:`MissingColumnsError` listing any required columns that are missing."""
    missing = [name for name in required_columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"Columns missing from {description}: {', '.join(missing)}"
        )


def add_missing_columns(
    df: DataFrame, column_types: Mapping[str, str], description: str
) -> DataFrame:
    """Add missing optional columns as typed nulls, with a warning for each."""
    missing = {
        name: data_type
        for name, data_type in column_types.items()
        if name not in df.columns
    }
    for name in missing:
        warnings.warn(
            f"No {name} column in {description}; filled with nulls",
            MissingColumnWarning,
            stacklevel=2,
        )
    return df.withColumns(
        {name: lit(None).cast(data_type) for name, data_type in missing.items()}
    )


def replace_nans_with_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all double columns."""
    return df.withColumns(
        {
            name: nan_to_null(name)
            for name, data_type in df.dtypes
            if data_type == "double"
        }
    )


def aggregate_to_rows(
    df: DataFrame,
    label_column: str,
    aggregates_by_label: Mapping[str, Mapping[str, Column]],
) -> DataFrame:
    """Compute several sets of aggregates with the same column names in one pass, returning one labelled row per set."""
    structs = [
        struct(lit(label).alias(label_column), *alias_columns(aggregates))
        for label, aggregates in aggregates_by_label.items()
    ]
    return df.agg(array(*structs).alias("rows")).select(inline("rows"))


def stack_columns(
    df: DataFrame,
    label_column: str,
    value_column: str,
    columns: Mapping[str, Column],
    *id_columns: str,
) -> DataFrame:
    """Unpivot ``columns`` into label/value rows, using the mapping keys as labels and dropping null values."""
    stack_args = [
        arg for label, column in columns.items() for arg in (lit(label), column)
    ]
    stacked_df = df.select(
        *id_columns,
        stack(lit(len(columns)), *stack_args).alias(label_column, value_column),
    )
    return stacked_df.where(col(value_column).isNotNull())


def combine_single_row_tables(first_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames, using scalar subqueries instead of a join."""
    subqueries = {
        f"_row_{index}": df.select(struct(*df.columns)).scalar()
        for index, df in enumerate(other_dfs)
    }
    return first_df.withColumns(subqueries).select(
        *first_df.columns, *(f"{name}.*" for name in subqueries)
    )
