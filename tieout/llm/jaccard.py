"""A self-join of documents on the Jaccard similarity of their word n-grams.

Documents with the same set of n-grams collapse into one node. The Chosen Path search groups potentially similar nodes
into small candidate pools, and each pool is compared exactly in tiles of bounded size. The connected components of
the resulting links are the similarity classes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    isnull,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from tieout.functions.headers import named
from tieout.llm import chosen_path, tiles
from tieout.llm.columns import unique_column_name
from tieout.llm.shingles import sketch
from tieout.operators.graphs import find_connected_components
from tieout.operators.joins import join_null_safe
from tieout.operators.ranking import top_n_per_key
from tieout.storage.scratch import materialise, workspace


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity join settings. Documents are linked if their sets of ``words``-word shingles reach the Jaccard ``threshold``."""

    words: int = 5
    threshold: float = 0.8
    # Minimum probability of finding a pair exactly at the threshold. Recall is higher for more similar pairs.
    recall: float = 0.995
    # A bucket of up to this many sets is not split further.
    leaf_sets: int = tiles.BLOCK_SETS


def similarity_classes(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id, class_id, n_links`` for every row.

    ``n_links`` counts the other rows that a row is linked to, including exact duplicates. A class is a connected
    component, identified by its smallest id. Every link is verified against the full sets of shingle hashes.

    Null text is treated as empty, and texts without words are linked only to their exact duplicates. Repeated rows
    are duplicates of each other. ``class_id`` is null only if every id in the class is null. Other columns are ignored.
    """
    return _cluster_documents(documents, config).select("doc_id", "class_id", "n_links")


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unchanged row per similarity class: the one with the smallest id, nulls last.

    Ties between rows with the same id and text go to the row whose other columns sort first as JSON.
    """
    *key_cols, rank_col = (
        unique_column_name(documents, name) for name in ("id_hash", "text_hash", "rank")
    )
    canonical_keys = (
        _cluster_documents(documents, config)
        .filter("is_first")
        .select(xxhash64("doc_id"), "text_hash")
    )
    # Hashes are never null, so the join can reuse the window's partitioning and the texts are shuffled only once.
    keyed_df = documents.withColumns(
        dict(zip(key_cols, [xxhash64("doc_id"), xxhash64("text")], strict=True))
    )
    tiebreaker = to_json(struct(*map(named, documents.drop("text").columns)))
    return (
        top_n_per_key(keyed_df, key_cols, [tiebreaker], 1, rank_col)
        .join(canonical_keys.toDF(*key_cols), key_cols, "left_semi")
        .drop(*key_cols, rank_col)
    )


def _cluster_documents(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    search_params = chosen_path.SearchParams.reaching(config.recall, config.threshold)
    with workspace(documents.sparkSession, "similarity") as store:
        sketches = documents.select(
            "doc_id",
            xxhash64("text").alias("text_hash"),
            sketch("text", config.words).alias("sketch"),
        )
        # Rows are ordered by this struct, so the minimum of a class gives both its id and its canonical row.
        row_id = monotonically_increasing_id().alias("number")
        sort_key = struct(
            isnull("doc_id").alias("is_nameless"), "doc_id", "text_hash", row_id
        )
        rows = store(sketches.select(sort_key.alias("row"), "sketch.*"))
        distinct_sets = store(
            rows.groupBy("digest")
            .agg(
                F.min("row").alias("first"),
                count("*").alias("copies"),
                first("signature").alias("signature"),
            )
            .withColumn("node", col("first.number"))
        )
        pools = chosen_path.pools(
            chosen_path.leaves(distinct_sets, search_params, config.leaf_sets, store)
        )
        pooled_nodes = store(pools.join(distinct_sets.select("node", "copies"), "node"))
        shingles = rows.select(
            col("row.number").alias("node"),
            col("row").alias("first"),
            "size",
            "shingles",
        )
        links = store(tiles.links(shingles, pooled_nodes, config.threshold, store))

        components = find_connected_components(links.select("first", "partner")).toDF(
            "first", "root"
        )
        link_counts = links.groupBy("first").agg(F.sum("links").alias("links"))
        classes = distinct_sets.join(link_counts, "first", "left").join(
            components, "first", "left"
        )
        root = coalesce("root", "first")
        class_assignments = join_null_safe(
            rows,
            classes.select("digest", "first", "copies", "links", "root"),
            ["digest"],
        ).select(
            "row.doc_id",
            "row.text_hash",
            root["doc_id"].alias("class_id"),
            (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
            (root["number"] == col("row.number")).alias("is_first"),
        )
        return materialise(class_assignments, "similarity-classes")
