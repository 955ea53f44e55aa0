"""Filter an extract with include and exclude lists, given as literal values or a DataFrame of any size."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from tieout.functions.headers import named
from tieout.operators.joins import anti_join, semi_join

# Literal values or a single-column DataFrame. Nulls and duplicates are ignored.
IdList = Collection | DataFrame


def include_ids(df: DataFrame, column: str, ids: IdList | None) -> DataFrame:
    """Return the rows whose ``column`` is in ``ids``. If ``ids`` is ``None``, keep every non-null value."""
    if ids is None:
        return df.filter(named(column).isNotNull())
    if isinstance(ids, DataFrame):
        return semi_join(df, ids.toDF(column))
    return df.filter(named(column).isin(_non_null_values(ids)))


def exclude_ids(df: DataFrame, column: str, ids: IdList | None) -> DataFrame:
    """Return the rows whose ``column`` is not in ``ids``. Unlike SQL ``NOT IN``, nulls never exclude a row."""
    if ids is None:
        return df
    if isinstance(ids, DataFrame):
        return anti_join(df, ids.toDF(column))
    return df.filter(
        named(column).isNull() | ~named(column).isin(_non_null_values(ids))
    )


def _non_null_values(ids: Collection) -> list:
    return [value for value in ids if value is not None]
