"""Graph traversal to any depth, with an iteration count that is logarithmic in that depth.

Each iteration is materialized to shared storage to truncate the lineage and tolerate executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from tieout.operators.joins import join_null_safe
from tieout.operators.salting import salted_join
from tieout.storage.scratch import materialise


def compute_shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Return ``ancestor_id, descendant_id, depth`` for all reachable pairs, given distinct (parent, child) edges.

    A node is its own descendant only in a cycle. Each iteration doubles the search depth: a shortest path with
    length in (d, 2d] is a shortest path of length d followed by one that has already been found.
    """
    endpoint_cols = ["ancestor_id", "descendant_id"]
    new_paths_df = paths_df = materialise(
        edges_df.toDF(*endpoint_cols).withColumn("depth", lit(1)), "paths"
    )
    depth = 1
    while not (frontier_df := new_paths_df.filter(col("depth") == depth)).isEmpty():
        extended_df = (
            join_paths(frontier_df, paths_df)
            .groupBy(endpoint_cols)
            .agg((F.min("depth") + depth).alias("depth"))
        )
        new_paths_df = materialise(
            extended_df.join(paths_df, endpoint_cols, "left_anti"), "paths"
        )
        paths_df = paths_df.union(new_paths_df)
        depth *= 2
    return paths_df


def join_paths(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Extend ``left_df`` paths with ``right_df`` paths, keeping the latter's ``depth``. High-degree nodes are salted."""
    incoming_df = left_df.select("ancestor_id", col("descendant_id").alias("via"))
    outgoing_df = right_df.withColumnRenamed("ancestor_id", "via")
    return salted_join(
        incoming_df, outgoing_df, ["via"], "inner", null_keys_match=False
    )


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node, where ``root`` is the minimum node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond". Each is a min aggregation and a join, so no task collects a high-degree node's neighbours.
    """
    high = col("high")
    low = col("low")
    min_neighbour = col("lowest")
    oriented_df = edges_df.select(
        greatest(*edges_df.columns).alias("high"), least(*edges_df.columns).alias("low")
    )
    edges_df = materialise(oriented_df.filter(high != low).distinct(), "edges")
    while not _is_star_forest(edges_df):
        large_star_df = join_null_safe(
            edges_df, _get_min_neighbours(edges_df).toDF("low", "lowest"), ["low"]
        )
        large_star_df = large_star_df.select(
            high, coalesce(min_neighbour, low).alias("low")
        ).distinct()
        small_star_df = join_null_safe(
            large_star_df, _get_min_neighbours(large_star_df), ["high"]
        )
        small_star_df = small_star_df.select(
            when(low == min_neighbour, high).otherwise(low).alias("high"),
            min_neighbour.alias("low"),
        )
        edges_df = materialise(small_star_df.distinct(), "edges")
    return edges_df.toDF("node", "root")


def cluster_links(links_df: DataFrame) -> DataFrame:
    """Return each ``source`` with its ``cluster`` and that cluster's ``sources`` and ``results`` counts.

    A cluster is a connected component of the (source, result) links, identified by its minimum source.
    """
    links_df = links_df.toDF("source", "result").distinct()
    min_sources_df = links_df.groupBy("result").agg(F.min("source").alias("owner"))
    # Replace each result with its minimum source, so one-to-one links skip the connected components loop.
    edges_df = materialise(
        join_null_safe(links_df, min_sources_df, ["result"]).drop("result"), "links"
    )
    roots_df = find_connected_components(edges_df).withColumnRenamed("node", "source")
    members_df = (
        edges_df.groupBy("source")
        .agg(count_if(col("source") == col("owner")).alias("owns"))
        .join(roots_df, "source", "left")
        .withColumn("cluster", coalesce("root", "source"))
    )
    sizes_df = members_df.groupBy("cluster").agg(
        count("*").alias("sources"), F.sum("owns").alias("results")
    )
    return join_null_safe(members_df, sizes_df, ["cluster"]).select(
        "source", "cluster", "sources", "results"
    )


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees_df.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()
