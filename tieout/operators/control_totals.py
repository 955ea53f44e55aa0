"""Control totals and checksums that identify which groups (e.g. sites) need a row-level audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    col,
    concat,
    conv,
    count,
    count_if,
    lpad,
    substring,
    when,
    zeroifnull,
)

from tieout.functions.canonical import column_to_string
from tieout.functions.digests import fingerprint
from tieout.operators.counting import count_rows_by_side

MONEY_TYPE = "decimal(28,4)"

# Each record is represented by the first 180 bits of its digest. Fifteen hex digits fit in a signed long.
DIGEST_WORD_COLUMNS = ("word_1", "word_2", "word_3")
HEX_DIGITS_PER_WORD = 15


def compute_subtotals(df: DataFrame, group_col: str, amount_col: str) -> DataFrame:
    """Return the row count (``rows``) and exact ``sum`` of ``amount_col`` for each group."""
    return df.groupBy(group_col).agg(
        count("*").alias("rows"), F.sum(amount_col).cast(MONEY_TYPE).alias("sum")
    )


def compare_control_totals(
    origin_df: DataFrame, destination_df: DataFrame, group_col: str
) -> DataFrame:
    """Roll up both sides' ``compute_subtotals`` output and flag groups with equal counts and sums as ``balanced``.

    Subtotals may have a finer grain than ``group_col``, so IDs can be translated after aggregation.
    """

    def prefix_totals(subtotals_df: DataFrame, side: str) -> DataFrame:
        return subtotals_df.select(
            group_col,
            col("rows").alias(f"{side}_rows"),
            col("sum").alias(f"{side}_sum"),
        )

    combined_df = prefix_totals(origin_df, "origin").unionByName(
        prefix_totals(destination_df, "dest"), allowMissingColumns=True
    )
    totals_df = combined_df.groupBy(group_col).agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in ("origin_rows", "dest_rows")],
        *[
            zeroifnull(F.sum(name)).cast(MONEY_TYPE).alias(name)
            for name in ("origin_sum", "dest_sum")
        ],
    )
    difference = (col("dest_sum") - col("origin_sum")).cast(MONEY_TYPE)
    is_balanced = (col("origin_rows") == col("dest_rows")) & (difference == 0)
    return totals_df.withColumns({"difference": difference, "balanced": is_balanced})


def compare_group_checksums(
    origin_df: DataFrame, destination_df: DataFrame, group_col: str
) -> DataFrame:
    """Return each side's distinct record count and checksum per group, and whether the sets are ``in_sync``.

    A record consists of all columns except ``group_col``. The checksum is the XOR of the distinct record digests,
    so it ignores order and duplicates, can be stored for later comparison, and is null for an empty set.
    """
    value_cols = [name for name in origin_df.columns if name != group_col]
    counts_df = count_rows_by_side(
        _compute_digests(origin_df, group_col, value_cols),
        _compute_digests(destination_df, group_col, value_cols),
    )
    in_origin = col("origin_rows") > 0
    in_destination = col("dest_rows") > 0
    return counts_df.groupBy(group_col).agg(
        count_if(in_origin).alias("origin_records"),
        count_if(in_destination).alias("dest_records"),
        _checksum(in_origin).alias("origin_checksum"),
        _checksum(in_destination).alias("dest_checksum"),
        bool_and(in_origin & in_destination).alias("in_sync"),
    )


def _compute_digests(df: DataFrame, group_col: str, value_cols: list[str]) -> DataFrame:
    digests_df = df.select(
        group_col,
        fingerprint(column_to_string(df, name) for name in value_cols).alias("digest"),
    )
    word_cols = [
        conv(
            substring("digest", index * HEX_DIGITS_PER_WORD + 1, HEX_DIGITS_PER_WORD),
            16,
            10,
        )
        .cast("long")
        .alias(name)
        for index, name in enumerate(DIGEST_WORD_COLUMNS)
    ]
    return digests_df.select(group_col, *word_cols)


def _checksum(condition: Column) -> Column:
    xor_words = (bit_xor(when(condition, col(name))) for name in DIGEST_WORD_COLUMNS)
    return concat(*[lpad(F.hex(word), HEX_DIGITS_PER_WORD, "0") for word in xor_words])
