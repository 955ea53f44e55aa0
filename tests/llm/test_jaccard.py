import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    brute_force_clusters,
    edited,
    prose,
    words,
)
from tests.support import to_multiset
from tieout.llm import chosen_path, tiles
from tieout.llm.chosen_path import SearchParams
from tieout.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    similarity_classes,
)
from tieout.llm.shingles import sketch
from tieout.operators import joins
from tieout.storage.scratch import workspace


def test_edge_cases_duplicates_and_chains_match_brute_force(table):
    chain = [prose(1, 200)]
    for step in range(12):
        chain.append(edited(chain[-1], step, 2))
    long_text = prose(2, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *chain,
        chain[3],
        chain[3].upper(),
        "?!",
        "?!",
        "!?",
        "One two.",
        "one, TWO",
        "two one",
    ]
    rows = list(
        enumerate(
            [
                *texts,
                long_text,
                edited(long_text, 1, 200),
                long_text[: len(long_text) // 2],
                *map(prose, range(5, 30)),
            ]
        )
    )
    assert to_multiset(
        similarity_classes(table(DOCUMENTS_SCHEMA, *rows))
    ) == to_multiset(brute_force_clusters(rows))


def test_skewed_buckets_are_split_and_tiled_without_missing_or_duplicate_edges(
    table, monkeypatch
):
    monkeypatch.setattr(tiles, "BLOCK_SETS", 40)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    original, passage = prose(1, 200), prose(2, 100)
    texts = [edited(original, n, 1 + n % 4) for n in range(250)] + [
        f"{passage} {prose(n, 60)}" for n in range(9, 200)
    ]
    rows = list(enumerate(texts + [original] * 100))
    clusters_df = similarity_classes(
        table(DOCUMENTS_SCHEMA, *rows), SimilarityConfig(leaf_sets=16)
    )
    assert to_multiset(clusters_df) == to_multiset(brute_force_clusters(rows))


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(table, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_SETS", 20)
    build_tiles, row_counts = tiles._tiles, []

    def tiles_spy(assignments_df, store):
        tiles_df = build_tiles(assignments_df, store)
        row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(tiles, "_tiles", tiles_spy)
    original = prose(1, 200)
    texts = (
        [f"{original} visitor{n}" for n in range(800)]
        + [edited(original, n, 4) for n in range(5)]
        + [original] * 3
    )
    rows = list(enumerate(texts))
    assert to_multiset(
        similarity_classes(table(DOCUMENTS_SCHEMA, *rows))
    ) == to_multiset(brute_force_clusters(rows))
    assert row_counts[0] < 3 * len(rows)


def test_meets_recall_at_threshold_and_rejects_pairs_below_it(table):
    # 54 words produce 50 shingles; the 44-word prefix shares 40 of them and the 43-word prefix shares 39.
    originals = [[f"{word}{n}" for word in words(n, 54)] for n in range(800)]
    texts = [
        " ".join(variant)
        for n, tokens in enumerate(originals)
        for variant in (tokens, tokens[: 44 if n < 600 else 43])
    ]
    matched_pairs = {
        row.class_id // 2
        for row in similarity_classes(
            table(DOCUMENTS_SCHEMA, *enumerate(texts))
        ).collect()
        if row[2]
    }
    assert (
        len(matched_pairs) >= 600 * SimilarityConfig().recall
        and max(matched_pairs) < 600
    )


def test_shared_passage_does_not_make_all_pairs_candidates(spark, table):
    passage = prose(0, 100)
    documents_df = table(
        DOCUMENTS_SCHEMA, *[(n, f"{passage} {prose(n, 100)}") for n in range(1, 1500)]
    )
    with workspace(spark, "test") as store:
        signatures_df = store(
            documents_df.select(
                col("doc_id").alias("node"),
                sketch("text", 5)["signature"].alias("signature"),
            )
        )
        leaves_df = chosen_path.leaves(
            signatures_df, SearchParams.reaching(0.995, 0.8), 16, store
        )
        assert leaves_df.agg(F.sum("members")).first()[0] < 0.03 * 1500**2


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.8, 0.95, 1.0])
def test_uses_minimum_runs_to_reach_target_recall(threshold):
    params = SearchParams.reaching(0.99, threshold)
    assert (
        SearchParams(params.tokens, params.branches, params.runs - 1).recall(threshold)
        < 0.99
        <= params.recall(threshold)
    )


def test_deduplication_keeps_exactly_one_row_per_cluster(table):
    text_a = prose(1)
    text_b = prose(2)
    text_c = prose(3)
    expected = [
        (3, edited(text_a, 1, 1), "a", 1),
        (4, text_b, "a", 1),
        (None, text_c, None, 1),
        (4, None, "a", None),
    ]
    duplicates = [
        (7, text_a, "a", 1),
        (None, text_a, "a", 1),
        (4, text_b, "a", 1),
        (4, text_b, "b", 1),
        (None, text_c, None, 1),
    ]
    documents_df = table(
        f"{DOCUMENTS_SCHEMA}, text_hash string, rank int",
        *duplicates,
        *expected,
        (9, "", "a", 1),
    )
    assert to_multiset(drop_near_duplicates(documents_df)) == to_multiset(expected)
