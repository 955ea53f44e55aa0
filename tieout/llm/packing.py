"""Bin-pack chunks into as few fixed-size sequences as possible, with a certified lower bound on the count.

Chunks are hashed into partitions of bounded size, and each is packed by best-fit decreasing. Dual-feasible
functions give a lower bound on its sequence count; a partition that meets its bound is optimal and is finalised.
A partition with an optimality gap finalises only its full sequences. The remaining sequences are reshuffled
with those of other partitions and repacked. Sequences are shuffled intact and split only if the new packing
is no worse, so an exchange never increases the sequence count.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tieout.llm.columns import unique_column_name
from tieout.llm.tasks import lengths_to_offsets, prepare_workers
from tieout.storage.scratch import materialise

PLACEMENT_COLUMNS = ("sequence_id", "offset", "certificate", "lower_bound")

# Orders of the Fekete-Schepers functions to try, in addition to the identity.
STAIRCASE_ORDERS = range(1, 21)


def pack(
    chunks: DataFrame,
    capacity: int,
    *,
    partition_pieces: int = 25_000,
    exchanges: int = 3,
) -> DataFrame:
    """Pack ``chunks`` by ``length``, assigning each a ``sequence_id`` and an ``offset`` within that sequence.

    Offsets are contiguous from 0, and no sequence exceeds ``capacity``. Chunks finalised together share a
    ``certificate`` and cannot be packed into fewer sequences than their ``lower_bound``. Each task holds
    about ``partition_pieces`` lengths; other columns are shuffled once, or not at all for full-length chunks.

    Duplicate rows are separate chunks, and ties are broken by input order. A chunk whose length is null or not
    between 1 and ``capacity`` gets nulls. Existing columns named in ``PLACEMENT_COLUMNS`` are replaced.
    """
    chunks = chunks.drop(*PLACEMENT_COLUMNS)
    id_column = unique_column_name(chunks, "number")
    length = col("length")
    indexed_df = materialise(
        chunks.withColumn(id_column, monotonically_increasing_id()), "pieces"
    )
    is_partial = coalesce(length.between(1, capacity - 1), lit(False))

    pending_df = (
        indexed_df.filter(is_partial)
        .select(id_column, length.cast("long"), id_column)
        .toDF("number", "length", "sequence_id")
    )
    finalised_dfs = []
    for round_index in range(exchanges + 1):
        num_partitions = max(1, math.ceil(pending_df.count() / partition_pieces))
        is_last_round = round_index == exchanges or num_partitions == 1
        packed_df = materialise(
            _pack_partitions(
                pending_df, capacity, num_partitions, round_index, is_last_round
            ),
            "packing",
        )
        finalised_dfs.append(
            packed_df.filter("settles").select(
                col("number").alias(id_column), *PLACEMENT_COLUMNS
            )
        )
        pending_df = packed_df.filter("not settles").select(pending_df.columns)
        if is_last_round:
            break

    singleton_placement = dict(
        zip(
            PLACEMENT_COLUMNS,
            [col(id_column), lit(0), col(id_column), lit(1)],
            strict=True,
        )
    )
    full_or_invalid_df = indexed_df.filter(~is_partial).withColumns(
        {
            name: when(length == capacity, value.cast("long"))
            for name, value in singleton_placement.items()
        }
    )
    return (
        indexed_df.filter(is_partial)
        .join(reduce(DataFrame.union, finalised_dfs), id_column)
        .unionByName(full_or_invalid_df)
        .drop(id_column)
    )


def packing_summary(packed_df: DataFrame) -> DataFrame:
    """Return one row with total ``tokens``, ``sequences`` and the optimality ``gap`` above the certified bounds."""
    certificate_stats = packed_df.groupBy("certificate").agg(
        F.sum("length").alias("tokens"),
        count_if(col("offset") == 0).alias("sequences"),
        F.max("lower_bound").alias("lower_bound"),
    )
    totals = {
        "tokens": "tokens",
        "sequences": "sequences",
        "gap": col("sequences") - col("lower_bound"),
    }
    return certificate_stats.dropna().agg(
        *[zeroifnull(F.sum(value)).alias(name) for name, value in totals.items()]
    )


def sequences(packed_df: DataFrame) -> DataFrame:
    """Assemble packed token chunks into training examples: ``sequence_id, ids, doc_ids, offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin index, placing items longest first into the fullest bin they fit."""
    bins = np.empty(len(lengths), np.int64)
    num_bins = 0
    residual_capacities = []
    bins_by_residual = defaultdict(list)
    order = np.argsort(-lengths, kind="stable")
    for index, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        best_fit_index = bisect_left(residual_capacities, length)
        if best_fit_index == len(residual_capacities):
            bin_id = num_bins
            residual = capacity
            num_bins = num_bins + 1
        else:
            residual = residual_capacities[best_fit_index]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residual_capacities[best_fit_index]
        bins[index] = bin_id
        if not bins_by_residual[residual - length]:
            insort(residual_capacities, residual - length)
        bins_by_residual[residual - length].append(bin_id)
    return bins


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins in any packing.

    A dual-feasible function transforms sizes so that items that fit in a bin still fit, and the transformed total
    bounds the bin count. Each staircase function is combined with each threshold, which drops items smaller than
    the threshold and counts a whole bin for items that leave less free space than the threshold.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    thresholds = np.append(sizes[2 * sizes <= capacity], (capacity + 1) // 2)
    starts = np.searchsorted(sizes, thresholds)
    ends = np.searchsorted(sizes, capacity - thresholds, "right")
    whole_bins = len(lengths) - lengths_to_offsets(counts)[ends]

    def compute_bound(transformed_sizes: np.ndarray, bin_size: int) -> int:
        prefix_sums = lengths_to_offsets(transformed_sizes * counts)
        return int(
            (
                whole_bins + -((prefix_sums[starts] - prefix_sums[ends]) // bin_size)
            ).max()
        )

    def apply_staircase(order: int) -> np.ndarray:
        steps, remainder = np.divmod(sizes * (order + 1), capacity)
        return np.where(remainder == 0, sizes * order, steps * capacity)

    return max(
        compute_bound(sizes, capacity),
        *(
            compute_bound(apply_staircase(order), capacity * order)
            for order in STAIRCASE_ORDERS
        ),
    )


def _pack_partitions(
    pending_df: DataFrame,
    capacity: int,
    num_partitions: int,
    round_index: int,
    is_last_round: bool,
) -> DataFrame:
    prepare_workers()
    schema = (
        ", ".join(f"{name} long" for name in ("number", "length", *PLACEMENT_COLUMNS))
        + ", settles boolean"
    )
    partition = pmod(xxhash64("sequence_id", lit(round_index)), lit(num_partitions))
    return (
        pending_df.withColumn("partition", partition)
        .groupBy("partition")
        .applyInArrow(
            lambda table: _repack(table.sort_by("number"), capacity, is_last_round),
            schema,
        )
    )


def _repack(table: pa.Table, capacity: int, is_last_round: bool) -> pa.Table:
    chunk_ids = table["number"].to_numpy()
    lengths = table["length"].to_numpy()
    _, current_bins = np.unique(table["sequence_id"].to_numpy(), return_inverse=True)
    bins = min(best_fit_decreasing(lengths, capacity), current_bins, key=np.max)
    bin_loads = np.bincount(bins, lengths).astype(np.int64)

    if is_last_round:
        is_finalised = np.ones(len(bins), bool)
    elif len(bin_loads) == lower_bound(lengths, capacity):
        # The bound is rounded up, so even an optimal partition's least-filled sequence is worth repacking next round.
        is_finalised = (bins != bin_loads.argmin()) | (bin_loads[bins] == capacity)
    else:
        is_finalised = bin_loads[bins] == capacity

    order = np.argsort(bins, kind="stable")
    offsets = np.empty_like(lengths)
    offsets[order] = (
        lengths_to_offsets(lengths[order])[:-1]
        - lengths_to_offsets(bin_loads)[bins[order]]
    )
    _, first_in_bin = np.unique(bins, return_index=True)
    return pa.table(
        {
            "number": chunk_ids,
            "length": lengths,
            "sequence_id": chunk_ids[first_in_bin][bins],
            "offset": offsets,
            "certificate": np.full(len(bins), chunk_ids[is_finalised.argmax()]),
            "lower_bound": np.full(
                len(bins), lower_bound(lengths[is_finalised], capacity)
            ),
            "settles": is_finalised,
        }
    )
