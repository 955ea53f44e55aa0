import base64
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, prose
from tieout.llm import fingerprints
from tieout.llm.fingerprints import (
    NEIGHBOURHOOD_SIZE,
    WINDOW_SIZE,
    EntropyHistogram,
    compare_texts,
    compute_entropy_scores,
    fingerprint,
    likeness,
)
from tieout.storage.tables import create_small_df

CORPUS = [*EDGE_CASE_TEXTS, *(prose(seed, 400) for seed in range(30))]


@pytest.fixture(scope="module")
def rarity(spark):
    return EntropyHistogram.measure(
        create_small_df(spark, enumerate(CORPUS), DOCUMENTS_SCHEMA)
    )


def brute_force_features(text, ranks):
    window_ranks = ranks[
        compute_entropy_scores(
            np.frombuffer((text or "").encode().ljust(WINDOW_SIZE, b"\0"), np.uint8)
        )
    ]
    popularity = Counter(
        min(
            range(max(start, 0), min(start + NEIGHBOURHOOD_SIZE, len(window_ranks))),
            key=window_ranks.__getitem__,
        )
        for start in range(1 - NEIGHBOURHOOD_SIZE, len(window_ranks))
    )
    return sorted(
        offset
        for offset, count in popularity.items()
        if count >= fingerprints.MIN_POPULARITY
    )


def test_rolling_entropy_matches_per_window_entropy():
    content = (prose(1, 60) + "=" * 50).encode() + bytes(range(60))
    for start, score in enumerate(
        compute_entropy_scores(np.frombuffer(content, np.uint8))
    ):
        probabilities = [
            count / WINDOW_SIZE
            for count in Counter(content[start : start + WINDOW_SIZE]).values()
        ]
        assert score == pytest.approx(
            -1000 * sum(p * math.log(p, WINDOW_SIZE) for p in probabilities), abs=1.1
        )


def test_histogram_counts_every_window(rarity):
    assert sum(rarity.windows) == sum(
        max(1, len((text or "").encode()) - WINDOW_SIZE + 1) for text in CORPUS
    )


@pytest.mark.parametrize("slab", [97, fingerprints.SLAB])
def test_features_are_independent_of_adjacent_texts_and_chunk_size(
    rarity, monkeypatch, slab
):
    monkeypatch.setattr(fingerprints, "SLAB", slab)
    buffer = fingerprints._TextBuffer(pa.array(CORPUS[:18]))
    ranks = rarity.ranks()
    per_text_features = zip(
        buffer.offsets[:-1],
        (brute_force_features(text, ranks) for text in CORPUS[:18]),
        strict=True,
    )
    assert buffer.features(ranks).tolist() == [
        start + offset for start, offsets in per_text_features for offset in offsets
    ]


def test_similarity_reflects_text_overlap(table, rarity):
    text = prose(100, 500)
    other_text = prose(101, 500)
    long_text = prose(102, 100_000)
    midpoint = len(text) // 2
    cases = [
        (text, text, 1.0, 1.0),
        (None, "", 1.0, 1.0),
        (text, text[midpoint:] + text[:midpoint], 0.85, 1.0),
        (text, text[:midpoint] + other_text[midpoint:], 0.35, 0.6),
        (text, other_text, 0.0, 0.05),
        ("a", "b", 0.0, 0.0),
        ("a", long_text, 0.0, 0.01),
        (long_text, long_text[:-5000] + other_text, 0.95, 0.999),
        (long_text, prose(103, 100_000), 0.0, 0.05),
    ]
    pairs_df = table("a string, b string, least double, most double", *cases)
    unfused_score = likeness(fingerprint("b", rarity), fingerprint("a", rarity)).alias(
        "apart"
    )
    for row in pairs_df.select(
        "least", "most", unfused_score, compare_texts("a", ["b"], rarity).alias("fused")
    ).collect():
        assert row.least <= row.apart <= row.most
        assert row.fused.likeness == [pytest.approx(row.apart)]


def test_long_texts_use_multiple_bloom_filters(table, rarity):
    texts_df = table("text string", (None,), ("ab" * 50_000,), (prose(1, 10_000),))
    filter_counts = [
        len(base64.b64decode(row[0])) // 256
        for row in texts_df.select(fingerprint("text", rarity)).collect()
    ]
    assert filter_counts[:2] == [1, 1] and filter_counts[2] > 8
