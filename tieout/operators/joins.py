"""Many-to-one joins that tolerate key skew on the left side.

Adaptive query execution (AQE) splits a skewed join only if both inputs come directly from a shuffle. A side
that was just grouped by the join key does not, since Spark reuses the aggregation's partitioning. Null-safe
keys hash differently from plain ones, so these joins shuffle both sides and can always be split. They have
no broadcast hint: Spark broadcasts the right side when its runtime size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    octet_length,
    pmod,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from tieout.functions.headers import named
from tieout.functions.status import all_equal

# Size limits for broadcasting a table.
BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 32 << 20


def fits_broadcast(materialized_df: DataFrame) -> bool:
    """Return whether a materialized table's row count and uncompressed size are within the broadcast limits."""
    if materialized_df.count() > BROADCAST_ROWS:
        return False
    return (
        materialized_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    ) <= BROADCAST_BYTES


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if a materialized table is small enough, to avoid shuffling the other join side."""
    return (
        broadcast(materialized_df)
        if fits_broadcast(materialized_df)
        else materialized_df
    )


def join_null_safe(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. ``right_df`` is expected to have one row per key."""
    right_aliases = {key: f"_right_key_{position}" for position, key in enumerate(keys)}
    join_condition = all_equal(
        (named(key), alias) for key, alias in right_aliases.items()
    )
    return rows.join(
        right_df.withColumnsRenamed(right_aliases), join_condition, how
    ).drop(*right_aliases.values())


def semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that have a match in ``keys_df``, joining on all its columns. Nulls never match."""
    return join_null_safe(
        rows, _distinct_non_null(keys_df), keys_df.columns, "left_semi"
    )


def anti_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that have no match in ``keys_df``, the complement of ``semi_join``."""
    return join_null_safe(
        rows, _distinct_non_null(keys_df), keys_df.columns, "left_anti"
    )


def flag_membership(rows: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column ``flag_col`` that is true for the rows ``semi_join`` would keep."""
    flagged_df = join_null_safe(
        rows,
        _distinct_non_null(keys_df).withColumn(flag_col, lit(True)),
        keys_df.columns,
    )
    return flagged_df.withColumn(flag_col, col(flag_col).isNotNull())


def bloom_semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Run ``semi_join`` with a Bloom pre-filter, for keys that match only a small fraction of ``rows``.

    ``keys_df`` must be materialized and have the same column types as ``rows``. A Bloom filter of at most
    ``BROADCAST_ROWS`` words drops most non-matching rows before the shuffle. False positives increase with
    the number of keys and are removed by the exact join.
    """
    key_hash = xxhash64(*map(named, keys_df.columns))
    word_index = pmod(key_hash, lit(BROADCAST_ROWS))
    positions = (
        shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    )
    first, second, third = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    bitmask = first.bitwiseOR(second).bitwiseOR(third)
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return semi_join(
        rows.join(broadcast(bloom_df), might_contain, "left_semi"), keys_df
    )


def _distinct_non_null(df: DataFrame) -> DataFrame:
    return df.dropna().distinct()
