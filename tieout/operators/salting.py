"""A salted many-to-many join that distributes each hot key across many tasks.

Spark neither broadcasts nor splits a full outer join, and it detects skew in other joins by input size,
not output size. Unmapped IDs, which all share the null key, would be processed by a single task.

Each hot key is therefore salted with a two-dimensional grid. A left row is assigned one grid row and
replicated across all grid columns; a right row is assigned one grid column and replicated across all grid
rows, so every pair is joined in exactly one cell. Hot keys are detected from a sample, which affects only
partitioning: the result always equals that of the unsalted join.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from tieout.functions.headers import named
from tieout.functions.status import all_of
from tieout.operators.joins import join_null_safe
from tieout.session import concurrently
from tieout.storage.scratch import materialise
from tieout.storage.tables import create_small_df

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 7

# Target number of output rows per grid cell.
ROWS_PER_CELL = 4_000

# Limits how many keys are collected and broadcast. Any remaining key has under 1/16 of an average task's rows.
HOT_KEYS_PER_PARTITION = 16

# Minimum occurrences in the sample needed to estimate a key's frequency.
MIN_SAMPLE_COUNT = 3

# Cells are hash partitioned, so an even distribution requires several cells per partition.
CELLS_PER_PARTITION = 4


def deterministic_salt(df: DataFrame) -> Column:
    """Return a hash of the row and its input partition ID, so duplicates in different partitions get different salts.

    Unlike a random salt, it is independent of row order, so a retried task partitions its rows identically.
    """
    hashable_cols = [
        named(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return xxhash64(spark_partition_id(), *hashable_cols)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    null_keys_match: bool = True,
    samples: Sequence[DataFrame] = (),
) -> DataFrame:
    """Run a salted ``inner``, ``left`` or ``full`` join, returning the keys followed by each side's other columns.

    Runs one job over the key columns to detect hot keys, and falls back to an unsalted join if there are none.
    An input whose plan contains a shuffle is materialized first to avoid recomputation. To skip that step,
    pass ``samples``: the keys of both sides, derived from their ``sampled`` inputs.
    """
    if not samples:
        left, right = materialize_if_shuffled(left, right)
        samples = sampled(left), sampled(right)
    non_key_cols = [
        named(name) for name in left.columns + right.columns if name not in keys
    ]
    grids_df = _build_hot_key_grids(*samples, keys, null_keys_match)
    join_keys = list(keys)
    if grids_df is not None:
        left = _assign_grid_cells(
            left, grids_df, keys, "left", takes="_grid_row", spans="_grid_column"
        )
        right = _assign_grid_cells(
            right, grids_df, keys, "right", takes="_grid_column", spans="_grid_row"
        )
        join_keys += ["_grid_row", "_grid_column"]

    right_aliases = {
        key: f"_right_key_{position}" for position, key in enumerate(join_keys)
    }
    join_condition = all_of(
        (
            named(key).eqNullSafe(col(alias))
            if null_keys_match
            else named(key) == col(alias)
        )
        for key, alias in right_aliases.items()
    )
    joined_df = left.join(right.withColumnsRenamed(right_aliases), join_condition, how)
    if grids_df is not None:
        # Drop unmatched replicas: a row is replicated only if the other side has its key, so it matches in another cell.
        is_matched = col("_left_copies").isNotNull() & col("_right_copies").isNotNull()
        joined_df = joined_df.filter(
            is_matched | (coalesce("_left_copies", "_right_copies") == 1)
        )
    return joined_df.select(
        *[coalesce(named(key), right_aliases[key]).alias(key) for key in keys],
        *non_key_cols,
    )


def compute_grid_shape(
    left_rows: float, right_rows: float, max_cells: int
) -> tuple[int, int]:
    """Return one key's grid height and width, proportional to each side's row count to minimize replication."""
    num_cells = min(math.ceil(left_rows * right_rows / ROWS_PER_CELL), max_cells)
    smaller, larger = sorted((left_rows, right_rows))
    short_dim = max(1, math.floor(math.sqrt(num_cells * smaller / larger)))
    long_dim = num_cells // short_dim
    return (long_dim, short_dim) if left_rows >= right_rows else (short_dim, long_dim)


def sampled(df: DataFrame) -> DataFrame:
    """Return the sample of ``df`` used to detect hot keys."""
    return df.sample(SAMPLE_FRACTION, SAMPLE_SEED)


def materialize_if_shuffled(*dfs: DataFrame) -> list[DataFrame]:
    """Return the DataFrames, materializing any whose recomputation would repeat a shuffle."""

    def materialize_if_needed(df: DataFrame) -> DataFrame:
        plan = df._jdf.queryExecution().analyzed().treeString()
        has_shuffle = re.search(
            r"^[ :+-]*(Join|Aggregate|Window|Deduplicate|Sort)\b", plan, re.MULTILINE
        )
        return materialise(df, "join-side") if has_shuffle else df

    return concurrently(
        dfs[0].sparkSession, *[partial(materialize_if_needed, df) for df in dfs]
    )


def _build_hot_key_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str], null_keys_match: bool
) -> DataFrame | None:
    spark = left.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot_keys_df = _estimate_hot_keys(left, right, keys).limit(
        HOT_KEYS_PER_PARTITION * num_partitions
    )
    grids = []
    for *key, left_rows, right_rows in hot_keys_df.collect():
        height, width = compute_grid_shape(
            left_rows, right_rows, CELLS_PER_PARTITION * num_partitions
        )
        replica_counts = (
            (width, height) if null_keys_match or None not in key else (1, 1)
        )
        grids.append((*key, height, width, *replica_counts))
    if not grids:
        return None
    schema = StructType([StructField(key, left.schema[key].dataType) for key in keys])
    for name in ("_left_slices", "_right_slices", "_left_copies", "_right_copies"):
        schema.add(name, "integer")
    return broadcast(create_small_df(spark, grids, schema))


def _estimate_hot_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find the keys that need salting from two samples, with estimated row counts per side (at least 1)."""
    key_cols = [named(key) for key in keys]

    def tag_side(df: DataFrame, is_left: bool) -> DataFrame:
        return df.select(*key_cols, lit(is_left).alias("_is_left"))

    def estimate_row_count(side_filter: Column) -> Column:
        sample_count = count_if(side_filter)
        return when(
            sample_count >= MIN_SAMPLE_COUNT, sample_count / SAMPLE_FRACTION
        ).otherwise(1.0)

    output_rows = col("_left_rows") * col("_right_rows")
    return (
        tag_side(left, True)
        .union(tag_side(right, False))
        .groupBy(key_cols)
        .agg(
            estimate_row_count(col("_is_left")).alias("_left_rows"),
            estimate_row_count(~col("_is_left")).alias("_right_rows"),
        )
        .filter(output_rows > CELLS_PER_PARTITION * ROWS_PER_CELL)
        .orderBy(output_rows.desc())
    )


def _assign_grid_cells(
    df: DataFrame,
    grids_df: DataFrame,
    keys: Sequence[str],
    side: str,
    takes: str,
    spans: str,
) -> DataFrame:
    num_buckets, num_replicas = (
        coalesce(f"_{side}_{name}", lit(1)) for name in ("slices", "copies")
    )
    salted_df = join_null_safe(df, grids_df, keys).select(
        *map(named, df.columns),
        when(num_buckets > 1, pmod(deterministic_salt(df), num_buckets).cast("int"))
        .otherwise(0)
        .alias(takes),
        num_replicas.alias(f"_{side}_copies"),
    )
    return salted_df.withColumn(
        spans, explode(sequence(lit(0), col(f"_{side}_copies") - 1))
    )
