"""Time-ordered operations per key that avoid sorting a hot key's entire history in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    desc_nulls_last,
    hour,
    last,
    lit,
    percentile_approx,
    row_number,
    unix_date,
    when,
)


def with_nearest_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    *,
    following: bool = False,
) -> DataFrame:
    """Add the previous non-null ``value`` per key as ``output_col``, or the next one if ``following`` is set.

    ``order_by`` must start with a time column, in which nulls count as earliest. Rows are bucketed by hour:
    each row uses the nearest value in its own bucket, falling back to the value carried over from other
    buckets. Only one row per bucket takes part in the carry-over, so each window partition holds at most
    one hour of rows or one row per hour.
    """
    sort_order = desc_nulls_last if following else asc_nulls_first
    timestamp = col(order_by[0])
    is_last = col("_is_last")
    preceding_frame = (Window.unboundedPreceding, -1)

    hour_window = Window.partitionBy(*keys, "_hour")
    ordered_hour_window = hour_window.orderBy(*map(sort_order, order_by))
    cross_hour_window = Window.partitionBy(
        *keys, is_last, when(~is_last, col("_hour"))
    ).orderBy(sort_order("_hour"))
    return (
        df.withColumns(
            {
                "_hour": unix_date(timestamp.cast("date")).cast("long") * 24
                + hour(timestamp),
                "_value": value,
            }
        )
        .withColumns(
            {
                "_nearby": last("_value", ignorenulls=True).over(
                    ordered_hour_window.rowsBetween(*preceding_frame)
                ),
                "_is_last": row_number().over(ordered_hour_window)
                == count("*").over(hour_window),
            }
        )
        .withColumn(
            "_handed_on",
            last(coalesce("_value", "_nearby"), ignorenulls=True).over(
                cross_hour_window.rowsBetween(*preceding_frame)
            ),
        )
        .withColumn(
            output_col,
            coalesce(
                "_nearby", F.max(when(is_last, col("_handed_on"))).over(hour_window)
            ),
        )
        .select(*df.columns, output_col)
    )


def arrival_batch(df: DataFrame, arrival_col: str, num_batches: int) -> Column:
    """Return a zero-based batch index from approximate quantiles of ``arrival_col``, which must be non-null."""
    fractions = [i / num_batches for i in range(1, num_batches + 1)]
    bounds = (
        df.agg(
            percentile_approx(arrival_col, fractions, 100).cast("array<string>")
        ).first()[0]
        or []
    )
    exceeds_bounds = (
        col(arrival_col) > lit(bound).cast(df.schema[arrival_col].dataType)
        for bound in bounds[:-1]
    )
    return sum((condition.cast("int") for condition in exceeds_bounds), lit(0))


def split_into_arrival_batches(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into one DataFrame per ``arrival_batch``."""
    batch_index = arrival_batch(df, arrival_col, num_batches)
    return [df.filter(batch_index == i) for i in range(num_batches)]
