"""Column-level reconciliation: match rates and recurring value substitutions.

Both operators aggregate by key instead of joining rows, so duplicate keys do not cause row explosion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from tieout.functions.canonical import unpivot_as_strings
from tieout.functions.headers import named
from tieout.functions.status import match_percentage
from tieout.operators.compare import Sides
from tieout.operators.counting import count_by_key
from tieout.operators.scoring import sum_counts


def compute_column_match_rates(sides: Sides) -> DataFrame:
    """Return the ``matches`` and ``mismatches`` pair counts and ``match_pct`` for each compared column."""
    matches = col("matches")
    mismatches = col("mismatches")
    counts_df = sum_counts(count_by_key(_unpivot_sides(sides)), by=["column_name"])
    return counts_df.select(
        "column_name",
        matches,
        mismatches,
        match_percentage(matches, matches + mismatches).alias("match_pct"),
    )


def find_recurring_substitutions(sides: Sides, min_keys: int) -> DataFrame:
    """Return ``column_name, expected, actual, keys`` for substitutions seen in at least ``min_keys`` keys.

    A recurring substitution usually indicates a missing mapping rule. Keys with multiple values for a
    column on either side are excluded for that column because the substitution is ambiguous.
    """

    def unique_value_or_null(col_name: str) -> Column:
        return when(F.min(col_name) == F.max(col_name), F.min(col_name)).alias(col_name)

    unpivoted = _unpivot_sides(sides)
    key_cols = [named(key) for key in unpivoted.keys]
    # Wrap values in a struct to distinguish a null value from a missing row.
    expected_df = unpivoted.expected.select(
        *key_cols, struct("value").alias("expected")
    )
    actual_df = unpivoted.actual.select(*key_cols, struct("value").alias("actual"))
    return (
        expected_df.unionByName(actual_df, allowMissingColumns=True)
        .groupBy(key_cols)
        .agg(unique_value_or_null("expected"), unique_value_or_null("actual"))
        .filter(col("expected") != col("actual"))
        .groupBy(
            "column_name",
            col("expected.value").alias("expected"),
            col("actual.value").alias("actual"),
        )
        .agg(count("*").alias("keys"))
        .filter(col("keys") >= min_keys)
    )


def _unpivot_sides(sides: Sides) -> Sides:
    """Unpivot both sides to one row per compared cell, adding ``column_name`` to the key."""
    expected_df, actual_df = (
        df.select(*map(named, sides.keys), unpivot_as_strings(df, sides.values))
        for df in (sides.expected, sides.actual)
    )
    return Sides(expected_df, actual_df, [*sides.keys, "column_name"], ["value"])
