"""Deterministic sampling. Both methods hash the IDs, so results are independent of row order and partitioning."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    pmod,
    sha2,
    sqrt,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tieout.functions.canonical import column_to_string
from tieout.functions.status import STATUS_COLUMN
from tieout.functions.text import null_to_empty
from tieout.operators.compare import Sides
from tieout.operators.counting import count_by_key, count_by_row, unpivot_status_counts
from tieout.operators.ranking import top_n_per_key

# A proportion's standard error is at most 50 / sqrt(n) percentage points; the margin is four standard errors.
MARGIN_POINTS = 200.0


def sample_for_review(sides: Sides, row_id: str, rows_per_status: int) -> DataFrame:
    """Sample distinct ``row_id`` and key combinations, stratified by status, by taking the lowest hashes.

    ``row_id`` identifies origin rows, and is null for an extra key.
    """
    id_cols = [row_id, *sides.keys]
    actual_df = sides.actual.drop(*sides.riders(sides.actual))
    statuses_df = (
        unpivot_status_counts(count_by_row(replace(sides, actual=actual_df)), id_cols)
        .drop("row_count")
        .distinct()
    )
    id_hash = sha2(
        concat_ws(
            ":",
            *[null_to_empty(column_to_string(statuses_df, name)) for name in id_cols],
        ),
        256,
    )
    sample_df = top_n_per_key(
        statuses_df, [STATUS_COLUMN], [id_hash], rows_per_status, "sample_rank"
    )
    return sample_df.select(STATUS_COLUMN, "sample_rank", *id_cols)


def is_sampled(row_id: Column, num_buckets: int) -> Column:
    """Return a predicate sampling about 1 in ``num_buckets`` integer IDs, consistently across tables."""
    return pmod(xxhash64(row_id.cast("long")), lit(num_buckets)) == 0


def estimate_match_rate(sample: Sides, population_size: int) -> DataFrame:
    """Return the percentage of sampled origin rows that have an exact match, with its margin of error."""
    match_cols = [*sample.keys, "_content"]
    expected_df, actual_df = (
        df.withColumn("_content", sample.content(df))
        for df in (sample.expected, sample.actual)
    )
    counts_df = count_by_key(Sides(expected_df, actual_df, match_cols, values=[])).agg(
        zeroifnull(F.sum("origin_rows")).alias("sampled"),
        F.sum(col("origin_rows") - col("missing")).alias("intact"),
    )
    return counts_df.select(
        lit(population_size).cast("long").alias("population"),
        "sampled",
        try_divide(100.0 * col("intact"), "sampled").alias("intact_pct"),
        try_divide(lit(MARGIN_POINTS), sqrt("sampled")).alias("margin_pct"),
    )
