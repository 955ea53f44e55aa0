"""Validate the assumptions behind an audit: key uniqueness, record uniqueness and referential integrity."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, greatest, when

from tieout.functions.canonical import column_to_string
from tieout.functions.headers import named
from tieout.functions.status import STATUS_COUNT_COLUMNS
from tieout.operators.compare import Sides
from tieout.operators.counting import count_by_key
from tieout.operators.joins import join_null_safe, anti_join
from tieout.operators.stacking import union_with_label


def find_duplicate_keys(sides: Sides) -> DataFrame:
    """Return keys duplicated on either side, with their cardinality (``shape``, e.g. ``1:N``) and ``audit_rows`` count."""
    counts_df = count_by_key(replace(sides, values=[]))
    return counts_df.filter(greatest("origin_rows", "dest_rows") > 1).select(
        *map(named, sides.keys),
        "origin_rows",
        "dest_rows",
        concat_ws(
            ":",
            _cardinality_label(col("origin_rows")),
            _cardinality_label(col("dest_rows")),
        ).alias("shape"),
        sum(map(col, STATUS_COUNT_COLUMNS)).alias("audit_rows"),
    )


def find_duplicate_records(df: DataFrame, row_id: str) -> DataFrame:
    """Find records that are identical in all columns except ``row_id``.

    Returns each ``row_id`` with its group's minimum ID (``first_id``) and size (``copies``).
    Records containing a null are excluded.
    """
    value_cols = [name for name in df.columns if name != row_id]
    non_null_df = df.dropna()
    groups_df = non_null_df.groupBy(value_cols).agg(
        F.min(row_id).alias("first_id"), count("*").alias("copies")
    )
    return join_null_safe(
        non_null_df, groups_df.filter(col("copies") > 1), value_cols, "inner"
    ).select(row_id, "first_id", "copies")


def find_orphans(
    child_dfs: dict[str, DataFrame], parent_ids_df: DataFrame
) -> DataFrame:
    """Return ``child_column, orphan_value, row_count`` for non-null foreign keys missing from ``parent_ids_df``.

    Each input must have a single column. The child tables are unioned so the parent is read only once.
    """
    foreign_keys_df = union_with_label(
        {name: df.toDF("value") for name, df in child_dfs.items()}, "child_column"
    )
    counts_df = foreign_keys_df.dropna().groupBy("child_column", "value").count()
    return anti_join(counts_df, parent_ids_df.toDF("value")).select(
        "child_column",
        column_to_string(counts_df, "value").alias("orphan_value"),
        col("count").alias("row_count"),
    )


def _cardinality_label(row_count: Column) -> Column:
    return when(row_count > 1, "N").otherwise(row_count.cast("string"))
