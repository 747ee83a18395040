"""Helpers for adding derived columns to a DataFrame with arbitrary column names."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_derived_columns(
    df: DataFrame,
    value: Column,
    derive: Callable[[Column], Mapping[str, Column]],
    in_place_of: str | None = None,
) -> DataFrame:
    """Compute ``value`` once and add the columns that ``derive`` builds from it, replacing any with the same names."""
    temp_col = unique_column_name(df, "_working")
    computed_df = df.withColumn(temp_col, value).drop(
        *[in_place_of] if in_place_of else []
    )
    return computed_df.withColumns(dict(derive(F.col(temp_col)))).drop(temp_col)
