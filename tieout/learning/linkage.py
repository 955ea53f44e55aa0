"""Supervised record linkage between two systems with no shared id, trained on known links.

Candidates are generated by blocking on match keys: combinations of fields, chosen so that any likely corruption
leaves one of them intact. Records with the same key value form a block. Every record in a small block is a candidate.
An oversized block is split into sub-blocks, one secondary field at a time, until only identical records remain together,
and each level contributes the records with the fewest known links. Every distinct record is therefore reachable
without an all-pairs comparison of any block. A logistic model then scores the candidates on field agreement and on
whether the destination id already has a known link.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from tieout.functions.status import all_of
from tieout.learning.models import LogisticModel, indicator
from tieout.operators.joins import join_null_safe, bloom_semi_join
from tieout.operators.ranking import top_n_per_key
from tieout.storage.scratch import materialise

REG_PARAM = 1e-4
MIN_SCORE = 0.2

# Larger blocks are split into sub-blocks. Blocks of two are common because people get loaded twice.
SMALL_BLOCK_SIZE = 2


def link_records(
    origin: DataFrame,
    destination: DataFrame,
    known_links: DataFrame,
    match_keys: Sequence[Sequence[str]],
    compare_fields: Callable[[Column, Column], Sequence[Column]],
) -> DataFrame:
    """Return ``origin_id, dest_id, score`` for every origin row; the last two are null if there is no likely match.

    Both tables must have ``id`` and the same fields and types. ``known_links`` maps some origin ids, once each.
    The first of the ``match_keys`` should be strict enough to resolve a row on its own.
    ``compare_fields`` takes two records as structs and returns their field agreement conditions.
    Pairs that meet no condition are never linked. Among identical records, the one with the fewest known links
    and the lowest id is chosen.
    """
    known_links = materialise(known_links.toDF("origin_id", "true_id"), "known-links")
    left = origin.select(
        col("id").alias("origin_id"), struct(origin.columns).alias("left")
    )
    left = materialise(left, "origin-records")
    right = materialise(
        _count_record_claims(destination, known_links), "dest-records"
    ).withColumn("dest_id", col("right.id"))

    indicators = [
        indicator(condition)
        for condition in (
            *compare_fields(col("left"), col("right")),
            _is_claimed_by_other(),
        )
    ]
    candidates = (
        join_null_safe(
            _generate_candidates(left, right, known_links, match_keys),
            right.drop("dest_id"),
            ["version"],
            "inner",
        )
        .join(left, "origin_id")
        .join(known_links, "origin_id", "left")
        .withColumn("dest_id", col("right.id"))
        .select(
            "origin_id",
            "dest_id",
            _is_true_link().alias("is_true_link"),
            array(indicators).alias("evidence"),
        )
    )
    candidates = materialise(candidates, "candidates")

    features = [col("evidence")[position] for position in range(len(indicators))]
    training_df = candidates.filter(col("is_true_link").isNotNull())
    model = LogisticModel.fit(training_df, features, col("is_true_link"), REG_PARAM)
    agreeing_pairs = candidates.filter(sum(features[:-1]) > 0)
    likely_matches = agreeing_pairs.withColumn(
        "score", model.probability(features)
    ).filter(col("score") >= MIN_SCORE)
    best_matches = top_n_per_key(
        likely_matches, ["origin_id"], [desc("score"), "dest_id"], 1, "rank"
    )
    return left.join(best_matches, "origin_id", "left").select(
        "origin_id", "dest_id", "score"
    )


def _is_true_link() -> Column:
    return col("dest_id") == col("true_id")


def _is_claimed_by_other() -> Column:
    return col("claims") > indicator(_is_true_link())


def _count_record_claims(destination: DataFrame, known_links: DataFrame) -> DataFrame:
    """Return each distinct record with its hash (``version``) and a summary of the known links to its id.

    ``claims`` counts those links, and ``claimant`` is their lowest origin id.
    All steps reuse one shuffle by id. The id is wrapped in an array to make a plain equi-join null-safe.
    """
    link_counts = known_links.groupBy(array("true_id").alias("owner"))
    link_counts = link_counts.agg(
        count("*").alias("claims"), F.min("origin_id").alias("claimant")
    )
    records = destination.select(
        array("id").alias("owner"), struct(destination.columns).alias("right")
    )
    records = (
        records.repartition("owner").distinct().withColumn("version", xxhash64("right"))
    )
    is_first = col("version") == F.min("version").over(Window.partitionBy("owner"))
    return (
        records.withColumn("is_first", is_first)
        .join(link_counts, "owner", "left")
        .fillna(0, "claims")
        .drop("owner")
    )


def _generate_candidates(
    left: DataFrame,
    right: DataFrame,
    known_links: DataFrame,
    match_keys: Sequence[Sequence[str]],
) -> DataFrame:
    """Generate distinct candidate pairs in up to two blocking passes.

    Most rows arrive unchanged, so a row skips the remaining keys if the first matches a record no other row is linked to.
    Known links are added as candidates too. Oversized blocks rarely produce them and would yield only negative examples.
    """
    first_pass = materialise(
        _generate_block_pairs(left, right, match_keys[:1]), "first-pass"
    )
    candidates = first_pass.union(_get_known_pairs(left, right, known_links))
    if fallback_keys := match_keys[1:]:
        is_own_link = (col("claims") == 1) & (col("claimant") == col("origin_id"))
        eligible_records = right.filter(
            (col("claims") == 0) | col("dest_id").isNotNull()
        )
        resolved = join_null_safe(
            first_pass, eligible_records, ["version"], "inner"
        ).filter((col("claims") == 0) | is_own_link)
        unresolved_ids = left.select("origin_id").join(
            resolved.select("origin_id"), "origin_id", "left_anti"
        )
        unresolved = bloom_semi_join(left, materialise(unresolved_ids, "unsettled-ids"))
        candidates = candidates.union(
            _generate_block_pairs(
                materialise(unresolved, "unsettled"), right, fallback_keys
            )
        )
    return candidates.distinct()


def _get_known_pairs(
    left: DataFrame, right: DataFrame, known_links: DataFrame
) -> DataFrame:
    """Pair each known ``origin_id`` with the first ``version`` of its linked id. Only ids with multiple links need a lookup."""
    first_versions = right.filter(col("is_first") & col("dest_id").isNotNull())
    one_to_one = first_versions.filter(col("claims") == 1).select(
        col("claimant").alias("origin_id"), "version"
    )
    many_to_one = first_versions.filter(col("claims") > 1).select(
        col("dest_id").alias("true_id"), "version"
    )
    pairs = one_to_one.union(
        join_null_safe(known_links, many_to_one, ["true_id"], "inner").select(
            one_to_one.columns
        )
    )
    return left.select("origin_id").join(pairs, "origin_id")


def _generate_block_pairs(
    left: DataFrame, right: DataFrame, match_keys: Sequence[Sequence[str]]
) -> DataFrame:
    """Pair each ``origin_id`` with the ``version`` of the candidate destination records in its blocks, once per block.

    Records are exploded to one row per match key, so only 64-bit hashes are shuffled. Ids, link counts and secondary
    fields are needed only for oversized blocks, whose records are re-read. The model scores the actual records.
    """
    origin_blocks = _assign_blocks(left, "left", match_keys, "origin_id")
    dest_blocks = _assign_blocks(right, "right", match_keys, "version")
    dest_blocks = top_n_per_key(
        dest_blocks, ["block"], ["version"], SMALL_BLOCK_SIZE + 1, "rank"
    )
    dest_blocks = dest_blocks.withColumn(
        "is_crowded", F.max("rank").over(Window.partitionBy("block")) > SMALL_BLOCK_SIZE
    )
    dest_blocks = materialise(
        dest_blocks.drop("rank").join(
            origin_blocks.select("block").distinct(), "block"
        ),
        "offers",
    )
    oversized_blocks = dest_blocks.filter("is_crowded").select("block")

    def assign_sub_blocks(
        rows: DataFrame, record_col: str, *keep_cols: str
    ) -> DataFrame:
        sub_block_keys = transform(
            "further", lambda _, i: xxhash64("block", F.slice("further", 1, i + 1))
        )
        members = bloom_semi_join(
            _assign_blocks_with_secondary_hashes(
                rows, record_col, match_keys, *keep_cols
            ),
            oversized_blocks,
        )
        return members.withColumn(
            "block", explode(array_prepend(sub_block_keys, col("block")))
        ).drop("further")

    dest_sub_blocks = assign_sub_blocks(right, "right", "version", "claims", "dest_id")
    least_linked = top_n_per_key(
        dest_sub_blocks,
        ["block"],
        ["claims", "dest_id", "version"],
        SMALL_BLOCK_SIZE,
        "rank",
    )
    candidates = (
        dest_blocks.filter(~col("is_crowded"))
        .select("block", "version")
        .union(least_linked.select("block", "version"))
    )
    origin_blocks = origin_blocks.unionByName(
        assign_sub_blocks(left, "left", "origin_id")
    )
    return join_null_safe(origin_blocks, candidates, ["block"], "inner").select(
        "origin_id", "version"
    )


def _assign_blocks(
    rows: DataFrame, record_col: str, match_keys: Sequence[Sequence[str]], keep_col: str
) -> DataFrame:
    """Explode each record into one row per match key with no null fields, with its blocking key in ``block``."""
    blocks = array(
        [_blocking_key(col(record_col), *key) for key in enumerate(match_keys)]
    )
    return rows.select(keep_col, explode(blocks).alias("block")).filter(
        col("block").isNotNull()
    )


def _assign_blocks_with_secondary_hashes(
    rows: DataFrame,
    record_col: str,
    match_keys: Sequence[Sequence[str]],
    *keep_cols: str,
) -> DataFrame:
    """Assign blocks as in ``_assign_blocks``, adding hashes of the fields outside each match key as ``further``.

    Each key rotates the secondary fields differently, so that one corrupted field does not break every sub-block.
    """
    values = col(record_col)
    fields = [name for name in rows.schema[record_col].dataType.names if name != "id"]

    def build_block_struct(number: int, key: Sequence[str]) -> Column:
        rotation = number % len(fields)
        secondary_hashes = [
            F.hash(values[name])
            for name in fields[rotation:] + fields[:rotation]
            if name not in key
        ]
        block = _blocking_key(values, number, key).alias("block")
        return struct(
            block, array(secondary_hashes).cast("array<int>").alias("further")
        )

    block_structs = array([build_block_struct(*key) for key in enumerate(match_keys)])
    return rows.select(*keep_cols, inline(block_structs)).filter(
        col("block").isNotNull()
    )


def _blocking_key(values: Column, number: int, key: Sequence[str]) -> Column:
    is_complete = all_of(values[name].isNotNull() for name in key)
    return when(is_complete, xxhash64(lit(number), *map(values.getField, key)))
