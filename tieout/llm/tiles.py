"""Exact Jaccard comparison of the shingle sets in each candidate pool, in tiles of bounded size.

Individual pairs are never emitted. Each tile outputs a link (match) count per set and one edge per set, which
is enough to recover the connected components.

A very large pool consists mostly of near-duplicates of one text. Two sets that each overlap enough with the
pool's centre are guaranteed to match, so they form a clique whose links are counted without comparison. Only
pairs involving a set outside the clique are compared, so any number of near-duplicates takes linear time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tieout.llm.shingles import SHINGLE_TYPE
from tieout.llm.tasks import to_flat_buffer
from tieout.operators.joins import join_null_safe, broadcast_if_small
from tieout.storage.scratch import Store

# A pool is split into blocks of about this many sets or shingles. Each tile covers a pair of blocks.
BLOCK_SETS = 512
BLOCK_SHINGLES = 1 << 20

_COLUMN_BATCH_SIZE = 4096


def links(
    sets_df: DataFrame, pools_df: DataFrame, threshold: float, store: Store
) -> DataFrame:
    """Return ``first, partner, links`` for each set and each tile or clique in which it has links.

    Both inputs must be materialised. ``sets_df`` has ``node, first, size, shingles``, and ``pools_df`` has the
    columns of ``chosen_path.pools`` plus the number of ``copies`` that each set represents.
    """
    candidates = pools_df.filter(col("company") > BLOCK_SETS).select(
        "node", "copies", col("home").alias("clique")
    )
    cliques = store(
        _verify_clique_members(
            sets_df.join(broadcast_if_small(candidates), "node"), threshold, store
        )
    )
    totals = cliques.groupBy("clique").agg(
        F.min("first").alias("partner"), F.sum("copies").alias("total")
    )
    clique_links = join_null_safe(cliques, totals, ["clique"]).select(
        "first", "partner", col("total") - col("copies")
    )

    members = sets_df.join(
        broadcast_if_small(pools_df.select("node", "copies", "pools")), "node"
    )
    members = members.join(
        broadcast_if_small(cliques.select("node", "clique")), "node", "left"
    )
    key_type = sets_df.schema["first"].dataType
    schema = (
        StructType()
        .add("first", key_type)
        .add("partner", key_type)
        .add("links", "long")
    )
    tiles = _tiles(members.withColumn("pool", explode("pools")), store).groupBy(
        "pool", "low", "high"
    )
    return tiles.applyInArrow(
        lambda tile: _compare_tile_pairs(tile, threshold), schema
    ).union(clique_links)


def _num_blocks(num_sets: Column, shingles: Column) -> Column:
    return ceil(
        greatest(num_sets / BLOCK_SETS, least(num_sets, shingles / BLOCK_SHINGLES))
    )


def _verify_clique_members(
    candidates: DataFrame, threshold: float, store: Store
) -> DataFrame:
    """Keep the candidates that belong to their ``clique``. Each block pairs with block 0, which defines the centre."""
    block_counts = store(
        candidates.groupBy("clique").agg(
            _num_blocks(count("*"), F.sum("size")).alias("blocks")
        )
    )
    block = col("block")
    num_blocks = col("blocks")
    output_schema = candidates.select("node", "first", "copies", "clique").schema
    return (
        join_null_safe(candidates, broadcast_if_small(block_counts), ["clique"])
        .withColumn("block", pmod(xxhash64("node"), num_blocks))
        .withColumn(
            "tile",
            explode(sequence(block, when(block == 0, num_blocks - 1).otherwise(block))),
        )
        .groupBy("clique", "tile")
        .applyInArrow(
            lambda tile: _filter_near_centre(tile, threshold).select(
                output_schema.names
            ),
            output_schema,
        )
    )


def _filter_near_centre(tile: pa.Table, threshold: float) -> pa.Table:
    """Keep the sets whose overlap with the centre guarantees that they match each other.

    Sets containing a and b of the centre's c shingles share at least a + b - c. Each retained set contributes
    its half of the overlap required for a match.
    """
    row_indices, shingles, sizes = _unpack_tile(tile)
    block = tile["block"].to_numpy()
    values, counts = np.unique(shingles[block[row_indices] == 0], return_counts=True)
    centre = values[2 * counts > np.count_nonzero(block == 0)]
    overlap = np.bincount(row_indices[np.isin(shingles, centre)], minlength=len(tile))
    is_near = (overlap - len(centre) / 2) * (1 + threshold) > threshold * sizes
    return tile.filter(is_near & (block == tile["tile"].to_numpy()))


def _tiles(seats: DataFrame, store: Store) -> DataFrame:
    """Assign each pool membership row in ``seats`` to a ``block`` and replicate it to every tile of that block.

    The largest clique of a large pool is its core. Core blocks are numbered last and pair only with non-core blocks.
    """
    num_sets = col("sets")
    size = col("size")
    clique = col("clique")
    num_core_sets = zeroifnull("core.sets")
    core_size = zeroifnull("core.size")
    largest_clique = F.max(when(clique.isNotNull(), struct(num_sets, size, clique)))
    large_pools = store(
        seats.groupBy("pool", clique)
        .agg(count("*").alias("sets"), F.sum(size).alias("size"))
        .groupBy("pool")
        .agg(
            F.sum(num_sets).alias("sets"),
            F.sum(size).alias("size"),
            largest_clique.alias("core"),
        )
        .filter(_num_blocks(num_sets, size) > 1)
        .select(
            "pool",
            col("core.clique").alias("core_clique"),
            _num_blocks(num_core_sets, core_size).alias("core_blocks"),
            _num_blocks(num_sets - num_core_sets, size - core_size).alias(
                "loose_blocks"
            ),
        )
    )
    non_core_blocks = coalesce("loose_blocks", lit(1))
    core_blocks = zeroifnull("core_blocks")
    in_core = clique == col("core_clique")
    node_hash = xxhash64("node")
    return (
        join_null_safe(seats, broadcast_if_small(large_pools), ["pool"])
        .filter(non_core_blocks > 0)
        .withColumn(
            "block",
            when(in_core, non_core_blocks + pmod(node_hash, core_blocks)).otherwise(
                pmod(node_hash, non_core_blocks)
            ),
        )
        .withColumn(
            "other",
            explode(
                sequence(
                    lit(0),
                    when(in_core, non_core_blocks).otherwise(
                        non_core_blocks + core_blocks
                    )
                    - 1,
                )
            ),
        )
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select(
            "pool",
            "low",
            "high",
            "block",
            "first",
            "copies",
            "pools",
            "clique",
            "shingles",
        )
    )


def _compare_tile_pairs(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare all pairs in a tile. Each pair counts only once: in its clique, or in its lowest-numbered shared pool."""
    tile = tile.sort_by("first").combine_chunks()
    pool, low, high = (tile[name][0].as_py() for name in ("pool", "low", "high"))
    row_indices, shingles, sizes = _unpack_tile(tile)
    intersections = _count_intersections(row_indices, shingles, len(tile))
    adjacency = intersections / (sizes[:, None] + sizes - intersections) >= threshold

    pools = tile["pools"].chunk(0)
    row_indices = pools.value_parent_indices().to_numpy()
    pool_ids = pools.flatten().to_numpy()
    adjacency &= (
        _count_intersections(
            row_indices[pool_ids < pool], pool_ids[pool_ids < pool], len(tile)
        )
        == 0
    )
    cliques = (
        tile["clique"].chunk(0).dictionary_encode().indices.fill_null(-1).to_numpy()
    )
    adjacency &= (cliques[:, None] != cliques) | (cliques < 0)
    group_ids = np.arange(len(tile)) if low == high else tile["block"].to_numpy()
    adjacency &= group_ids[:, None] != group_ids

    link_counts = adjacency @ tile["copies"].to_numpy()
    edges = pa.table(
        {
            "first": tile["first"],
            "partner": tile["first"].take(_connected_components(adjacency)),
            "links": link_counts,
        }
    )
    return edges.filter(link_counts > 0)


def _unpack_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index of each shingle, the flattened shingles, and the size of each row's set."""
    shingles, offsets = to_flat_buffer(tile["shingles"].combine_chunks(), SHINGLE_TYPE)
    sizes = np.diff(offsets)
    return np.repeat(np.arange(len(tile)), sizes), shingles, sizes


def _count_intersections(
    row_indices: np.ndarray, values: np.ndarray, num_rows: int
) -> np.ndarray:
    """Count the values shared by each pair of distinct rows. Values that occur in only one row are skipped."""
    _, value_ids, counts = np.unique(values, return_inverse=True, return_counts=True)
    is_shared = counts[value_ids] > 1
    row_indices = row_indices[is_shared]
    col_indices = (np.cumsum(counts > 1) - 1)[value_ids[is_shared]]
    intersections = np.zeros((num_rows, num_rows))
    num_cols = np.count_nonzero(counts > 1)
    for start in range(0, num_cols, _COLUMN_BATCH_SIZE):
        in_batch = (col_indices >= start) & (col_indices < start + _COLUMN_BATCH_SIZE)
        incidence = np.zeros(
            (num_rows, min(_COLUMN_BATCH_SIZE, num_cols - start)), np.float32
        )
        incidence[row_indices[in_batch], col_indices[in_batch] - start] = 1
        intersections += incidence @ incidence.T
    return intersections


def _connected_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency), dtype=np.int32)
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = new_labels[new_labels]
    return labels
