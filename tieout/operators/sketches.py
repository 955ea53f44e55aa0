"""Low-cost approximate comparisons of two systems, using sketches that are much smaller than the data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    count,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
    xxhash64,
)

from tieout.operators.joins import BROADCAST_BYTES, join_null_safe
from tieout.operators.salting import deterministic_salt

# Input partitions per merge group. Sketches are merged in two stages so that no single task receives them all.
MERGE_FAN_IN = 512

# Theta sketches of 2^16 entries have a standard error of 0.4%.
THETA_LOG_ENTRIES = 16

# A frequent-items sketch of this size has an error below 0.1% of the row count.
MAX_TRACKED_VALUES = 4096

# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 10_000

# These parameters give the Bloom filter a false positive rate of about 0.15%.
BLOOM_KEYS_PER_WORD = 3
BLOOM_BITS_PER_KEY = 6
BLOOM_WORDS_PER_SHARD = 1024


def estimate_key_overlap(
    origin_keys_df: DataFrame, destination_keys_df: DataFrame
) -> DataFrame:
    """Estimate ``origin_keys``, ``dest_keys``, ``union_keys`` and ``shared_keys`` for two single-column DataFrames."""

    def build_partial_sketches(keys_df: DataFrame, side: str) -> DataFrame:
        # Hash the keys first, because the sketch ignores empty strings.
        sketch = theta_sketch_agg(
            xxhash64(col("key").cast("string")), THETA_LOG_ENTRIES
        )
        return _by_merge_group(keys_df.toDF("key").dropna()).agg(sketch.alias(side))

    sketches_df = (
        build_partial_sketches(origin_keys_df, "origin")
        .unionByName(
            build_partial_sketches(destination_keys_df, "dest"),
            allowMissingColumns=True,
        )
        .agg(
            *[
                theta_union_agg(side, THETA_LOG_ENTRIES).alias(side)
                for side in ("origin", "dest")
            ]
        )
    )
    origin_count = theta_sketch_estimate("origin")
    destination_count = theta_sketch_estimate("dest")
    union_count = theta_sketch_estimate(
        theta_union("origin", "dest", THETA_LOG_ENTRIES)
    )
    shared_count = theta_sketch_estimate(theta_intersection("origin", "dest"))
    return sketches_df.select(
        origin_count.alias("origin_keys"),
        destination_count.alias("dest_keys"),
        greatest(union_count, origin_count, destination_count).alias("union_keys"),
        least(shared_count, origin_count, destination_count).alias("shared_keys"),
    )


def find_heavy_hitters(rows: DataFrame, column: str, min_fraction: float) -> DataFrame:
    """Find the values, including null, estimated to occur in at least ``min_fraction`` of the rows.

    The result has columns ``key_value, estimated_rows, side_rows``.
    """
    partial_df = _by_merge_group(rows.select(col(column).alias("value"))).agg(
        call_function(
            "approx_top_k_accumulate", col("value"), lit(MAX_TRACKED_VALUES)
        ).alias("sketch"),
        count("*").alias("rows"),
    )
    merged_df = partial_df.groupBy(lit("all")).agg(
        call_function(
            "approx_top_k_combine", col("sketch"), lit(MAX_TRACKED_VALUES)
        ).alias("sketch"),
        F.sum("rows").alias("side_rows"),
    )
    max_candidates = lit(min(math.ceil(2 / min_fraction), MAX_TRACKED_VALUES))
    top_k = call_function("approx_top_k_estimate", col("sketch"), max_candidates)
    candidates_df = merged_df.select(
        inline(top_k).alias("key_value", "estimated_rows"), "side_rows"
    )
    return candidates_df.filter(
        col("estimated_rows") >= min_fraction * col("side_rows")
    )


def estimate_quantiles(
    rows: DataFrame, column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return one row per ``percentile`` with the exact ``value_count`` and the approximate quantile of ``column``."""
    fractions = [percentile / 100 for percentile in percentiles]
    summary_df = rows.agg(
        count(column).alias("value_count"),
        percentile_approx(column, fractions, QUANTILE_ACCURACY).alias("at"),
    )
    exploded_df = summary_df.select(
        "*", posexplode(lit(list(percentiles))).alias("index", "percentile")
    )
    return exploded_df.select(
        "percentile", "value_count", get("at", "index").alias(column)
    )


def bloom_anti_join(rows: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is null or absent from ``keys_df``, using an approximate anti join.

    False positives may drop a few unmatched rows, but a matched row is never returned.

    The Bloom filter stores each key's bits in a single 64-bit word and uses under 3 bytes per key. If it is
    small enough, it is broadcast and ``rows`` is not shuffled. Otherwise, rows are joined to its shards with
    a shuffle hash join, which avoids a sort.
    """
    num_shards = keys_df.count() // (BLOOM_KEYS_PER_WORD * BLOOM_WORDS_PER_SHARD) + 1
    text = col(key).cast("string")
    word_index = pmod(xxhash64(text), lit(num_shards * BLOOM_WORDS_PER_SHARD))
    bitmask = _bloom_bits(text)
    zero_words_df = rows.sparkSession.range(
        num_shards * BLOOM_WORDS_PER_SHARD
    ).withColumn("bits", lit(0))
    bloom_df = (
        zero_words_df.union(keys_df.toDF(key).dropna().select(word_index, bitmask))
        .withColumn("_shard", col("id") % num_shards)
        .groupBy("_shard", "id")
        .agg(bit_or("bits").alias("bits"))
        .groupBy("_shard")
        .agg(sort_array(collect_list(struct("id", "bits")))["bits"].alias("_words"))
    )
    can_broadcast = num_shards * BLOOM_WORDS_PER_SHARD * 8 <= BROADCAST_BYTES
    # Null keys need no lookup, so salt them across shards to avoid skew.
    sharded_df = rows.withColumn(
        "_shard",
        pmod(
            when(text.isNull(), deterministic_salt(rows)).otherwise(word_index),
            lit(num_shards),
        ),
    )
    joined_df = join_null_safe(
        sharded_df,
        bloom_df.hint("broadcast" if can_broadcast else "shuffle_hash"),
        ["_shard"],
    )
    set_bits = get("_words", floor(word_index / num_shards).cast("int"))
    return joined_df.filter(
        text.isNull() | (set_bits.bitwiseAND(bitmask) != bitmask)
    ).select(rows.columns)


def _bloom_bits(text: Column) -> Column:
    key_hash = xxhash64(lit("bits"), text)
    one = lit(1).cast("long")
    positions = (
        shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63)
        for i in range(BLOOM_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", one, position.cast("int")) for position in positions
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


def _by_merge_group(rows: DataFrame) -> GroupedData:
    return rows.withColumn(
        "_merge_group", floor(spark_partition_id() / MERGE_FAN_IN)
    ).groupBy("_merge_group")
