"""Union DataFrames that share a schema, labeling each row with its source."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_with_label(dfs_by_name: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, prepending a column ``label_col`` with the name of each row's source."""
    labeled_dfs = (
        df.select(lit(str(name)).alias(label_col), "*")
        for name, df in dfs_by_name.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)


def union_sides(origin_df: DataFrame, destination_df: DataFrame) -> DataFrame:
    """Union the origin and destination results, prepending a ``side`` column to distinguish them."""
    return union_with_label(
        {"origin": origin_df, "destination": destination_df}, "side"
    )
