"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using Spark built-in functions.

A key's shard depends only on the key and the number of shards, with no hash ring or lookup table. When shards
are appended, rows move only to the new shards, and only as many as are needed to balance them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    floor,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tieout.functions.headers import named
from tieout.llm.columns import unique_column_name

# The multiplier of the algorithm's 64-bit linear congruential generator.
MULTIPLIER = 2862933555777941757

# A key jumps about ln(num_shards) times. Even with 2^31 shards, fewer than one in 10^30 would exceed this limit.
MAX_JUMPS = 100

_LOW_32_MASK = (1 << 32) - 1


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard for a 64-bit ``key``, matching the published algorithm exactly."""
    if not 0 < num_shards < 1 << 31:
        raise ValueError(f"Cannot make {num_shards} shards")

    def make_state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        fields = {"high": high, "low": low, "shard": shard, "target": target}
        return struct(
            *[value.cast("long").alias(name) for name, value in fields.items()]
        )

    def jump(acc: Column, _: Column) -> Column:
        high, low = _next_random(acc["high"], acc["low"])
        top_bits = shiftright(high, 1)
        target = floor((acc["target"] + 1) * (float(1 << 31) / (top_bits + 1)))
        return when(
            acc["target"] < num_shards, make_state(high, low, acc["target"], target)
        ).otherwise(acc)

    initial_state = make_state(
        shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_32_MASK), lit(0), lit(0)
    )
    steps = array_repeat(lit(0), min(num_shards, MAX_JUMPS))
    return aggregate(steps, initial_state, jump, lambda acc: acc["shard"].cast("int"))


def shard_for_key(key: Column, num_shards: int) -> Column:
    """Return the shard for a key of any type, including null. Keys are hashed as strings, so 7 and "7" match."""
    return jump_hash(xxhash64(key.cast("string")), num_shards)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    key: str = "doc_id",
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a consecutive zero-based index within the shard.

    Slots are ordered by a hash of the key and the ``tie_break`` columns, which shuffles each shard
    deterministically. Each shard is split into hash-range buckets that are numbered in parallel and offset by
    the row count of the preceding buckets. Pass ``tie_break`` columns if keys are duplicated or null, to spread
    those rows across buckets.

    Rows that still tie get adjacent slots. Existing ``shard`` and ``slot`` columns are replaced.
    """
    order_col, bucket_col, offset_col = (
        unique_column_name(df, name) for name in ("order", "stretch", "before")
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = max(1, math.ceil(math.log2(16 * num_partitions / num_shards)))
    sharded = df.withColumns(
        {
            "shard": shard_for_key(named(key), num_shards),
            order_col: xxhash64(
                lit("slot"), named(key).cast("string"), *map(named, tie_break)
            ),
        }
    ).withColumn(bucket_col, shiftright(order_col, 64 - bucket_bits))

    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy(bucket_col))
    offsets = (
        sharded.groupBy("shard", bucket_col)
        .count()
        .select("shard", bucket_col, (running_total - col("count")).alias(offset_col))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", bucket_col).orderBy(order_col, named(key))
    )
    data_cols = [named(name) for name in df.drop("shard", "slot").columns]
    slot = col(offset_col) + row_number - 1
    return sharded.join(offsets, ["shard", bucket_col]).select(
        *data_cols, "shard", slot.alias("slot")
    )


def find_rows_to_reshard(
    df: DataFrame, num_shards: int, new_num_shards: int, *, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that must move when the shard count changes, with their ``shard`` and ``new_shard``."""
    shard_cols = {
        "shard": shard_for_key(named(key), num_shards),
        "new_shard": shard_for_key(named(key), new_num_shards),
    }
    return df.withColumns(shard_cols).filter(col("shard") != col("new_shard"))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _next_random(high: Column, low: Column) -> tuple[Column, Column]:
    """Compute ``value * MULTIPLIER + 1`` modulo 2^64 on 32-bit halves, since ANSI mode raises on overflow.

    The multiplier's low half is represented as a negative number, which keeps every product within a long.
    """
    low_factor = (MULTIPLIER & _LOW_32_MASK) - (1 << 32)
    high_factor = (MULTIPLIER - low_factor) >> 32
    low_product = low * low_factor + 1
    high_product = high * low_factor + low * high_factor + shiftright(low_product, 32)
    return high_product.bitwiseAND(_LOW_32_MASK), low_product.bitwiseAND(_LOW_32_MASK)
