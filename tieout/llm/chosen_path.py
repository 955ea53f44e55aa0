"""Candidate generation for the Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018).

A run starts with all sets in one bucket. A bucket is split by sampling a few tokens at the same signature positions
in every set and grouping the sets whose samples match. Each split has several branches, so that
a similar pair is expected to collide in more than one at any depth, while a
dissimilar pair is quickly separated. A bucket becomes a leaf when it is small, or when splitting no longer shrinks
it enough because its sets are nearly identical. Independent runs execute in parallel to reach the target recall.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from tieout.llm.shingles import MINHASH_VALUE_BYTES, NUM_PERMUTATIONS
from tieout.operators.joins import join_null_safe, broadcast_if_small
from tieout.storage.scratch import Store

# A pair at the threshold is expected to collide in at least this many branches of a split.
EXPECTED_OFFSPRING = 1.6
MIN_BRANCHES = 4
MAX_TOKENS = 8
MAX_RUNS = 50

# A bucket that is split again has at most half the sets of its parent, so no path is longer than this.
MAX_PATH_LENGTH = 40


@dataclass(frozen=True)
class SearchParams:
    """Search parameters: ``runs`` trees, with ``branches`` branches per split and ``tokens`` samples per branch."""

    tokens: int
    branches: int
    runs: int

    @classmethod
    def reaching(cls, target_recall: float, threshold: float) -> SearchParams:
        """Return the parameters with the fewest runs that reach ``target_recall`` for a pair at ``threshold``."""
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        branches = max(MIN_BRANCHES, math.ceil(EXPECTED_OFFSPRING / threshold))
        tokens = max(
            (
                n
                for n in range(1, MAX_TOKENS + 1)
                if branches * threshold**n >= EXPECTED_OFFSPRING
            ),
            default=1,
        )
        for runs in range(1, MAX_RUNS + 1):
            if (params := cls(tokens, branches, runs)).recall(
                threshold
            ) >= target_recall:
                return params
        raise ValueError(f"A recall of {target_recall} takes more than {MAX_RUNS} runs")

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair shares a leaf at the maximum path length; shorter paths have higher recall.

        This is the survival probability of a branching process, averaged over the number of matching MinHash values.
        """
        match_counts = np.arange(NUM_PERMUTATIONS + 1)
        binomial_coeffs = np.array(
            [float(math.comb(NUM_PERMUTATIONS, count)) for count in match_counts]
        )
        binomial_pmf = (
            binomial_coeffs
            * similarity**match_counts
            * (1 - similarity) ** (NUM_PERMUTATIONS - match_counts)
        )
        survival_probs = np.ones(len(match_counts))
        for _ in range(MAX_PATH_LENGTH):
            survival_probs = (
                1
                - (
                    1
                    - (match_counts / NUM_PERMUTATIONS) ** self.tokens * survival_probs
                )
                ** self.branches
            )
        return float(1 - binomial_pmf @ (1 - survival_probs) ** self.runs)


def leaves(
    sets: DataFrame, params: SearchParams, leaf_size: int, store: Store
) -> DataFrame:
    """Return ``node, leaf, members`` for every set in a leaf of two or more. ``sets`` must have ``node`` and ``signature``.

    Buckets are only counted, never collected, so even a skewed bucket holding a third of all sets is safe.
    """
    signatures = sets.select("node", "signature")
    bucket_size = col("members")
    roots = explode(sequence(lit(1).cast("long"), lit(params.runs)))
    buckets = signatures.select(
        "*", roots.alias("path"), lit(None).cast("long").alias("members")
    )
    # The branches combined must contain fewer pairs than their parent bucket.
    split_reduced_pairs = coalesce(
        bucket_size * math.sqrt(params.branches) <= col("parent_members"), lit(True)
    )
    should_split = (bucket_size > leaf_size) & split_reduced_pairs
    leaf_dfs = []
    while True:
        branched = buckets.withColumn(
            "branch", explode(sequence(lit(1), lit(params.branches)))
        )
        child_paths = branched.select(
            "node",
            _next_path_hash(params).alias("path"),
            bucket_size.alias("parent_members"),
        )
        shared_paths = (
            child_paths.groupBy("path")
            .agg(F.count("*").alias("members"))
            .filter(bucket_size > 1)
        )
        level = store(join_null_safe(child_paths, shared_paths, ["path"], "inner"))
        leaf_dfs.append(
            level.filter(~should_split).select(
                "node", col("path").alias("leaf"), "members"
            )
        )
        oversized_buckets = level.filter(should_split).select("node", "path", "members")
        if oversized_buckets.isEmpty():
            return reduce(DataFrame.union, leaf_dfs)
        buckets = signatures.join(broadcast_if_small(oversized_buckets), "node")


def pools(leaves_df: DataFrame) -> DataFrame:
    """Merge heavily overlapping leaves into candidate pools, returning ``node, pools, home, company`` for each set.

    Every run finds the same cluster of near-duplicates, with slightly different members. Each set votes for its largest
    leaf, and a leaf joins the pool of one that at least half its members vote for, so the cluster is compared about once.
    ``home`` is the pool of a set's largest leaf, and ``company`` is the size of that leaf.
    """
    leaf = struct("members", "leaf")
    node_leaves = leaves_df.groupBy("node").agg(collect_list(leaf).alias("leaves"))
    merge_targets = (
        node_leaves.select(array_max("leaves").alias("host"), inline("leaves"))
        .groupBy("leaf", "members", "host")
        .count()
        .filter(2 * col("count") >= col("members"))
        .groupBy("leaf")
        .agg(F.max("host")["leaf"].alias("host"))
    )
    pool_id = coalesce("host", "leaf")
    return (
        join_null_safe(leaves_df, merge_targets, ["leaf"])
        .groupBy("node")
        .agg(
            collect_set(pool_id).alias("pools"),
            max_by(pool_id, leaf).alias("home"),
            F.max("members").alias("company"),
        )
    )


def _next_path_hash(params: SearchParams) -> Column:
    def sample_token(sample_index: int) -> Column:
        position = pmod(
            xxhash64("path", "branch", lit(sample_index)), lit(NUM_PERMUTATIONS)
        ).cast("int")
        return substring(
            "signature", position * MINHASH_VALUE_BYTES + 1, MINHASH_VALUE_BYTES
        )

    return xxhash64("path", "branch", *map(sample_token, range(params.tokens)))
