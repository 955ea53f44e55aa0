"""Aggregate status counts into summaries and pass/fail scorecards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count_if,
    get,
    grouping_id,
    lit,
    zeroifnull,
)

from tieout.functions.status import (
    COUNT_COLUMN_BY_STATUS,
    STATUS_COUNT_COLUMNS,
    STATUS_COLUMN,
    match_percentage,
    outcome,
    status_sort_key,
)

SCORECARD_COLUMNS = ("outcome", *STATUS_COUNT_COLUMNS, "total", "match_pct")


def status_summary(reconciled_df: DataFrame) -> DataFrame:
    """Return ``reconciliation_status, count`` in reporting order, omitting statuses with no rows."""
    return reconciled_df.groupBy(STATUS_COLUMN).count().orderBy(status_sort_key())


def count_statuses(reconciled_df: DataFrame) -> DataFrame:
    """Aggregate reconciled rows into a single row with the four status counts."""
    return reconciled_df.agg(
        *[
            count_if(col(STATUS_COLUMN) == status).alias(name)
            for status, name in COUNT_COLUMN_BY_STATUS.items()
        ]
    )


def sum_counts(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the four count columns per group. Without ``by``, return one row even for empty input."""
    return counts_df.groupBy(*by).agg(*_count_sum_exprs())


def score(counts_df: DataFrame, label_cols: Sequence[Column | str] = ()) -> DataFrame:
    """Build a scorecard for each row of status counts: outcome, counts, total and match rate."""
    matches, mismatches, missing, extra = map(col, STATUS_COUNT_COLUMNS)
    total = matches + mismatches + missing + extra
    return counts_df.select(
        *label_cols,
        outcome(mismatches, missing).alias("outcome"),
        *STATUS_COUNT_COLUMNS,
        total.alias("total"),
        match_percentage(matches, total).alias("match_pct"),
    )


def scorecard(counts_df: DataFrame) -> DataFrame:
    """Build a single scorecard from all rows of status counts."""
    return score(sum_counts(counts_df))


def rollup_scorecards(counts_df: DataFrame, levels: dict[str, str]) -> DataFrame:
    """Build scorecards for each rollup level, plus a grand total (``all``) that is present even for empty input.

    ``levels`` maps each level name to its column, ordered from coarsest to finest.
    """
    group_cols = list(levels.values())
    zero_counts_df = sum_counts(counts_df.filter(lit(False)))
    leaf_counts_df = sum_counts(counts_df, by=group_cols).unionByName(
        zero_counts_df, allowMissingColumns=True
    )
    rollup_df = leaf_counts_df.rollup(group_cols).agg(
        bit_count(grouping_id()).alias("levels_up"), *_count_sum_exprs()
    )
    level = get(lit([*reversed(levels), "all"]), "levels_up").alias("level")
    return score(rollup_df, [level, *group_cols]).filter(
        (col("total") > 0) | (col("level") == "all")
    )


def _count_sum_exprs() -> list[Column]:
    return [zeroifnull(F.sum(name)).alias(name) for name in STATUS_COUNT_COLUMNS]
