"""Compute reconciliation counts without building row pairs.

A key with m origin rows and n destination rows produces m * n pairs. These operators multiply row counts
to get the same totals as counting the ``compare`` output. Cost is linear in the input size, and duplicates
are aggregated before the shuffle, so hot keys do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from tieout.functions.canonical import column_to_string
from tieout.functions.digests import compact_fingerprint
from tieout.functions.headers import named
from tieout.functions.status import (
    COUNT_COLUMN_BY_STATUS,
    EXTRA,
    MISSING,
    STATUS_COLUMN,
)
from tieout.operators.compare import Sides
from tieout.operators.joins import join_null_safe
from tieout.storage.scratch import materialise

# Types for which native and string equality agree. This also holds for doubles, except for 0.0 and -0.0.
NARROW_TYPES = (
    IntegralType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
    DecimalType,
)

# Keys with more distinct rows than this are too large for a single task and are treated as hot keys.
MAX_ROWS_PER_KEY = 100_000


def count_by_key(sides: Sides) -> DataFrame:
    """Return ``origin_rows``, ``dest_rows`` and the four status counts for each key on either side."""
    key_cols = [named(key) for key in sides.keys]
    origin_rows = col("origin_rows")
    dest_rows = col("dest_rows")
    matches = col("matches")
    row_counts_df = count_rows_by_side(
        _compact_rows(sides, sides.expected), _compact_rows(sides, sides.actual)
    )
    key_counts_df = row_counts_df.groupBy(key_cols).agg(
        F.sum(origin_rows).alias("origin_rows"),
        F.sum(dest_rows).alias("dest_rows"),
        F.sum(origin_rows * dest_rows).alias("matches"),
    )
    return key_counts_df.withColumns(
        {
            "mismatches": origin_rows * dest_rows - matches,
            "missing": when(dest_rows == 0, origin_rows).otherwise(0),
            "extra": when(origin_rows == 0, dest_rows).otherwise(0),
        }
    )


def count_by_row(sides: Sides, max_rows_per_key: int = MAX_ROWS_PER_KEY) -> DataFrame:
    """Return the keys, passthrough columns and status counts of origin rows and extra destination rows.

    Group the result by any passthrough column, such as site, to break down the totals. Both sides are read once
    and aggregated together, collapsing duplicates. Per-key totals use window functions, or joins for hot keys.
    """
    key_cols = [named(key) for key in sides.keys]
    expected_df, actual_df = (
        _with_content(sides, df).drop(*sides.values)
        for df in (sides.expected, sides.actual)
    )
    row_counts_df = materialise(count_rows_by_side(expected_df, actual_df), "variants")
    total_specs = {
        "_equal_rows": ("dest_rows", [*sides.keys, "_content"]),
        "_dest_rows": ("dest_rows", sides.keys),
        "_origin_rows": ("origin_rows", sides.keys),
    }
    window_totals = {
        name: F.sum(count_col).over(Window.partitionBy(*map(named, by)))
        for name, (count_col, by) in total_specs.items()
    }

    hot_keys_df = (
        row_counts_df.groupBy(key_cols)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > max_rows_per_key)
    )
    if hot_keys_df.isEmpty():
        totals_df = row_counts_df.withColumns(window_totals)
    else:
        hot_keys_df = materialise(hot_keys_df.select(key_cols), "crowded-keys")
        regular_df, skewed_df = (
            join_null_safe(row_counts_df, hot_keys_df, sides.keys, how)
            for how in ("left_anti", "left_semi")
        )
        joined_df = skewed_df = materialise(skewed_df, "variants")
        for name, (count_col, by) in total_specs.items():
            joined_df = join_null_safe(
                joined_df,
                skewed_df.groupBy(*map(named, by)).agg(F.sum(count_col).alias(name)),
                by,
            )
        totals_df = regular_df.withColumns(window_totals).unionByName(joined_df)

    origin_rows = col("origin_rows")
    matching_rows = col("_equal_rows")
    key_dest_rows = col("_dest_rows")
    is_extra = col("_origin_rows") == 0
    status_counts = {
        "matches": origin_rows * matching_rows,
        "mismatches": origin_rows * (key_dest_rows - matching_rows),
        "missing": when(key_dest_rows == 0, origin_rows).otherwise(0),
        "extra": when(is_extra, col("dest_rows")).otherwise(0),
    }
    status_counts_df = totals_df.filter((origin_rows > 0) | is_extra).withColumns(
        status_counts
    )
    return status_counts_df.drop("_content", "origin_rows", "dest_rows", *total_specs)


def flag_matched_rows(sides: Sides, flag_col: str) -> DataFrame:
    """Add a boolean ``flag_col`` to each origin row, true if a destination row has the same key and values."""
    join_keys = [*sides.keys, "_content"]
    actual_df = (
        _with_content(sides, sides.actual).select(*map(named, join_keys)).distinct()
    )
    flagged_df = join_null_safe(
        _with_content(sides, sides.expected),
        actual_df.withColumn(flag_col, lit(True)),
        join_keys,
    )
    return flagged_df.withColumn(flag_col, col(flag_col).isNotNull()).drop("_content")


def find_missing_rows(sides: Sides) -> DataFrame:
    """Return the origin rows whose key is not in the destination."""
    return _find_unmatched_rows(sides, sides.expected, sides.actual)


def find_extra_rows(sides: Sides) -> DataFrame:
    """Return the destination rows whose key is not in the origin."""
    return _find_unmatched_rows(sides, sides.actual, sides.expected)


def unpivot_status_counts(counts_df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot the four count columns into one row per status with a nonzero ``row_count``."""
    status_structs = [
        struct(lit(status).alias(STATUS_COLUMN), col(count_col).alias("row_count"))
        for status, count_col in COUNT_COLUMN_BY_STATUS.items()
    ]
    return counts_df.select(*map(named, id_cols), inline(array(status_structs))).filter(
        col("row_count") > 0
    )


def count_rows_by_side(origin_df: DataFrame, destination_df: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences in two compatible tables as ``origin_rows`` and ``dest_rows``."""
    in_origin = col("_in_origin")
    return (
        origin_df.withColumn("_in_origin", lit(True))
        .unionByName(
            destination_df.withColumn("_in_origin", lit(False)),
            allowMissingColumns=True,
        )
        .groupBy(*map(named, dict.fromkeys(origin_df.columns + destination_df.columns)))
        .agg(
            count_if(in_origin).alias("origin_rows"),
            count_if(~in_origin).alias("dest_rows"),
        )
    )


def multiset_difference(origin_df: DataFrame, destination_df: DataFrame) -> DataFrame:
    """Reconcile two tables with no shared key, returning the distinct rows whose occurrence counts differ."""
    sides = Sides(origin_df, destination_df, keys=origin_df.columns, values=[])
    counts_df = count_rows_by_side(
        *(df.select(_comparable_keys(sides, df)) for df in (origin_df, destination_df))
    )
    count_diff = col("origin_rows") - col("dest_rows")
    return counts_df.filter(count_diff != 0).withColumn(
        STATUS_COLUMN, when(count_diff > 0, MISSING).otherwise(EXTRA)
    )


def _find_unmatched_rows(sides: Sides, df: DataFrame, other_df: DataFrame) -> DataFrame:
    other_keys_df = other_df.select(_comparable_keys(sides, other_df)).distinct()
    return join_null_safe(
        _with_comparable_keys(sides, df), other_keys_df, sides.keys, "left_anti"
    )


def _with_content(sides: Sides, df: DataFrame) -> DataFrame:
    return _with_comparable_keys(sides, df).withColumn("_content", sides.content(df))


def _with_comparable_keys(sides: Sides, df: DataFrame) -> DataFrame:
    non_key_cols = [named(name) for name in df.columns if name not in sides.keys]
    return df.select(*_comparable_keys(sides, df), *non_key_cols)


def _has_matching_type(
    sides: Sides, name: str, allowed_types: type | tuple[type, ...]
) -> bool:
    data_type = sides.expected.schema[name].dataType
    return (
        isinstance(data_type, allowed_types)
        and data_type == sides.actual.schema[name].dataType
    )


def _comparable_keys(sides: Sides, df: DataFrame) -> list[Column]:
    return [
        (
            named(key)
            if _has_matching_type(sides, key, NARROW_TYPES)
            else column_to_string(df, key)
        ).alias(key)
        for key in sides.keys
    ]


def _compact_rows(sides: Sides, df: DataFrame) -> DataFrame:
    """Select one side's keys and a bounded-width encoding of its values, avoiding string casts where possible."""
    narrow_cols, string_cols = [], []
    for name in sides.values:
        value = named(name)
        if _has_matching_type(sides, name, NARROW_TYPES):
            narrow_cols.append(value)
        elif _has_matching_type(sides, name, DoubleType):
            narrow_cols += [value, when(value == 0, value.cast("string"))]
        else:
            string_cols.append(column_to_string(df, name))
    parts = [
        part.alias(f"_part_{index}")
        for index, part in enumerate([*narrow_cols, compact_fingerprint(string_cols)])
    ]
    return df.select(*_comparable_keys(sides, df), *parts)
