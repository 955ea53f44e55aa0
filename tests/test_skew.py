"""Tests that skew handling distributes hot keys across tasks without changing results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from tests.support import to_multiset, executed_plan
from tieout import IdMap, Lookup, Sides
from tieout.operators.columns import compute_column_match_rates
from tieout.operators.differences import find_discrepancies, find_mismatch_patterns
from tieout.operators.graphs import join_paths
from tieout.operators.salting import compute_grid_shape, salted_join
from tieout.sinks.reports import materialize_reconciled_rows

# Join key -> (left row count, right row count).
SKEW_CASES = {
    "hot left": (30_000, 2),
    "hot right": (1, 20_000),
    "only left": (20_000, 0),
    "only right": (0, 20_000),
    "many pairs": (700, 600),
    None: (20_000, 3),
    "cold": (2, 2),
    "lonely": (0, 1),
}


@pytest.fixture
def as_if_large(settings):
    """Disable auto-broadcast joins and partition coalescing so small test tables are planned like large ones."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def build_keyed_df(spark, counts, value_column):
    counts_df = spark.createDataFrame(
        list(counts.items()), "key string, size int"
    ).filter("size > 0")
    return counts_df.select(
        "key", explode(sequence(lit(1), "size")).alias(value_column)
    )


def max_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    ("how", "nulls_match"),
    [("full", True), ("full", False), ("left", True), ("inner", True)],
)
def test_salted_join_matches_unsalted_join(spark, how, nulls_match):
    left, right = (
        build_keyed_df(
            spark, {key: counts[side] for key, counts in SKEW_CASES.items()}, column
        )
        for side, column in enumerate("ab")
    )
    join_condition = expr("key <=> other" if nulls_match else "key = other")
    unsalted_df = left.join(right.toDF("other", "b"), join_condition, how).withColumn(
        "key", coalesce("key", "other")
    )

    def compute_checksums(df):
        return to_multiset(
            df.groupBy("key").agg(count("a"), count("b"), F.sum(F.hash("a", "b")))
        )

    assert compute_checksums(
        salted_join(left, right, ["key"], how, null_keys_match=nulls_match)
    ) == compute_checksums(unsalted_df)


@pytest.mark.parametrize(
    "value", [col, lambda name: lit(0)], ids=["different rows", "copies"]
)
def test_hot_key_is_distributed_across_partitions(spark, as_if_large, value):
    key = when(col("id") % 2 == 0, col("id")).alias("key")
    left = spark.range(0, 200_000, numPartitions=32).select(key, value("id").alias("a"))
    joined = salted_join(left, spark.range(1000).toDF("key"), ["key"], "full")
    assert max_partition_share(joined) < 0.3
    assert (
        max_partition_share(
            materialize_reconciled_rows(
                Sides(left, left.filter("key < 1000"), ["key"], ["a"])
            )
        )
        < 0.3
    )


def test_paths_through_hub_are_distributed_across_partitions(spark, as_if_large):
    spokes = spark.range(1, 1500)
    columns = ("ancestor_id", "descendant_id", "depth")
    paths = spokes.select("id", lit(0), lit(1)).union(
        spokes.select(lit(0), -col("id"), lit(1))
    )
    assert (
        max_partition_share(join_paths(paths.toDF(*columns), paths.toDF(*columns)))
        < 0.3
    )


def test_unskewed_join_shuffles_each_side_once_without_replication(spark, as_if_large):
    plan = executed_plan(
        salted_join(spark.range(1000), spark.range(500, 1500), ["id"], "full")
    )
    assert plan.count("Exchange") == 2 and "Generate" not in plan


@pytest.mark.parametrize(
    ("left", "right", "shape"),
    [
        (8000, 1, (2, 1)),
        (1, 10**9, (1, 64)),
        (10**6, 10**6, (8, 8)),
        (4000, 1000, (16, 4)),
    ],
)
def test_salt_grid_shape_scales_with_row_counts_per_side(left, right, shape):
    assert compute_grid_shape(left, right, max_cells=64) == shape


def test_aqe_splits_skewed_lookup_join(spark, as_if_large, settings):
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 40_000, numPartitions=8).withColumn(
        "site", greatest(col("id") - 38_000, lit(0))
    )
    lookup = Lookup(
        spark.range(2000).select("id", F.hex("id").alias("new")), order_by="id"
    )
    assert "skew=true" in executed_plan(
        lookup.translate(df, "site", IdMap("id", "new", "last"), into="result")
    )


def test_column_comparison_avoids_join_explosion_on_hot_key(spark):
    row_count = 50_000
    df = spark.range(row_count).select(
        "id", lit("hot").alias("k"), col("id").alias("a"), (col("id") % 2).alias("b")
    )
    sides = Sides(df, df.drop("id"), ["k"], ["a", "b"])
    patterns = {
        row.pattern: row.pairs for row in find_mismatch_patterns(sides, "id").collect()
    }
    assert patterns == {
        "a": row_count * row_count // 2 - row_count,
        "a,b": row_count * row_count // 2,
    }
    matches = {
        row.column_name: row.matches
        for row in compute_column_match_rates(sides).collect()
    }
    assert matches == {"a": row_count, "b": row_count * row_count // 2}


def test_discrepancies_are_found_without_materializing_matching_pairs(spark):
    df = spark.range(50_000).select(
        lit("hot").alias("k"), least("id", lit(2)).alias("v")
    )
    mismatch_counts = (
        find_discrepancies(Sides(df, df.filter("v > 0"), ["k"], ["v"]))
        .groupBy("v_expected", "v_actual")
        .count()
    )
    assert to_multiset(mismatch_counts) == to_multiset(
        [("0", "1", 1), ("0", "2", 49_998), ("1", "2", 49_998), ("2", "1", 49_998)]
    )


@pytest.mark.parametrize(("max_bytes", "broadcasts"), [(1000, True), (100, False)])
def test_discrepancy_keys_are_broadcast_only_within_size_limit(
    table, as_if_large, plans_of, max_bytes, broadcasts
):
    expected = table("k int, v string", (1, "a"), (None, "a"), (3, "a"))
    actual = table("k long, v string", (1, "a"), (None, "a"), (None, "b"), (4, "a"))
    discrepancies = []
    plans = plans_of(
        lambda: discrepancies.extend(
            find_discrepancies(
                Sides(expected, actual, ["k"], ["v"]), max_bytes
            ).collect()
        )
    )
    assert ("LeftSemi" in plans) == broadcasts
    assert to_multiset(discrepancies) == to_multiset(
        [
            (None, "a", "b", "MISMATCH"),
            ("3", "a", None, "MISSING_IN_DEST"),
            ("4", None, "a", "EXTRA_IN_DEST"),
        ]
    )
