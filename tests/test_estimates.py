"""Test that estimates stay within their error bounds and that checksums distinguish different record sets."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.support import run_query, current_plan
from tieout.operators import sketches
from tieout.plans import estimates, profiles

SIDES = {"origin": "keyed_users", "destination": "people"}


@pytest.fixture(params=["medium_data", "messy_data", "empty_data"])
def folder(request):
    return request.getfixturevalue(request.param)


def column(folder, query):
    return [value for (value,) in run_query(folder, query)]


def test_key_overlap(spark, folder):
    keys = {"person_id": ("person_key", "id"), "email": ("email_address", "email")}
    overlaps = estimates.key_overlap(spark, folder).collect()
    assert [row.key_name for row in overlaps] == list(keys)
    for row in overlaps:
        origin, destination = (
            set(column(folder, f"SELECT {key} FROM {table_name}")) - {None}
            for key, table_name in zip(keys[row.key_name], SIDES.values())
        )
        exact_counts = [
            len(origin),
            len(destination),
            len(origin | destination),
            len(origin & destination),
        ]
        assert list(row[1:]) == pytest.approx(exact_counts, rel=0.02)


def test_key_overlap_above_sketch_capacity(spark):
    overlap = sketches.estimate_key_overlap(
        spark.range(1_000_000), spark.range(600_000, 2_000_000)
    ).first()
    assert list(overlap) == pytest.approx(
        [1_000_000, 1_400_000, 2_000_000, 400_000], rel=0.03
    )


def test_certainly_missing_has_no_false_positives_and_few_false_negatives(
    spark, folder
):
    missing = set(
        run_query(
            folder, "SELECT user_id, person_id FROM user_audit WHERE actual IS NULL"
        )
    )
    detected = [
        tuple(row) for row in estimates.certainly_missing(spark, folder).collect()
    ]
    false_negatives = missing - set(detected)
    assert len(detected) == len(missing) - len(false_negatives)
    assert len(false_negatives) <= 2 and all(
        key is not None for _, key in false_negatives
    )


@pytest.mark.parametrize(
    ("max_bytes", "join"),
    [(sketches.BROADCAST_BYTES, "BroadcastHash"), (0, "ShuffledHash")],
)
def test_bloom_filter_has_low_false_positive_rate(spark, monkeypatch, max_bytes, join):
    monkeypatch.setattr(sketches, "BROADCAST_BYTES", max_bytes)
    unmatched_df = sketches.bloom_anti_join(
        spark.range(400_000), "id", spark.range(200_000)
    )
    assert join in current_plan(unmatched_df) and "Sort " not in current_plan(
        unmatched_df
    )
    min_id, unmatched_count = unmatched_df.agg(F.min("id"), F.count("*")).first()
    assert min_id >= 200_000 and unmatched_count > 0.995 * 200_000


def test_true_match_rate_is_within_margin_of_error(spark, folder):
    per_user_sql = "FROM user_audit WHERE user_id NOT NULL GROUP BY user_id"
    match_flags = column(
        folder, f"SELECT bool_or(reconciliation_status = 'MATCH') {per_user_sql}"
    )
    (estimate,) = estimates.match_rate(spark, folder).collect()
    assert estimate.users == len(match_flags)
    assert (
        abs(estimate.sampled_users - len(match_flags) / 10)
        <= 1.5 * math.sqrt(len(match_flags)) + 1
    )
    if match_flags:
        assert estimate.margin_pct == 200 / math.sqrt(estimate.sampled_users)
        assert (
            abs(estimate.intact_pct - 100 * sum(match_flags) / len(match_flags))
            <= estimate.margin_pct
        )
    else:
        assert (estimate.intact_pct, estimate.margin_pct) == (None, None)


def test_quantiles_are_input_values_within_rank_error(spark, folder):
    rates = {
        side: sorted(
            column(folder, f"SELECT pay_rate FROM {table_name} WHERE pay_rate NOT NULL")
        )
        for side, table_name in SIDES.items()
    }
    quantiles = estimates.pay_quantiles(spark, folder).collect()
    assert len(quantiles) == 14
    for side, percentile, count, rate in quantiles:
        assert count == len(rates[side]) and (
            rate in rates[side] if count else rate is None
        )
        rank = count * percentile / 100
        tolerance = count / 500 + 1
        assert (
            bisect_left(rates[side], rate) + 1 - tolerance
            <= rank
            <= bisect_right(rates[side], rate) + tolerance
        )


def test_finds_all_heavy_hitters_and_excludes_infrequent_values(spark, folder):
    results = estimates.placeholder_emails(spark, folder).collect()
    for side, table_name in SIDES.items():
        counts = Counter(column(folder, f"SELECT identity[1] FROM {table_name}"))
        heavy_hitters = {row.key_value: row for row in results if row.side == side}
        assert {
            value for value, count in counts.items() if count >= 0.005 * counts.total()
        } <= set(heavy_hitters)
        for value, row in heavy_hitters.items():
            assert row.side_rows == counts.total()
            assert (
                abs(row.estimated_rows - counts[value])
                <= 0.0025 * row.side_rows
                <= counts[value]
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    value = (
        when(bucket < 5, "heavy")
        .when(bucket < 7, "light")
        .when(bucket >= 20, col("id").cast("string"))
    )
    df = spark.range(0, 10**6, numPartitions=16).select(value.alias("v"))
    heavy_hitters = sketches.find_heavy_hitters(
        df, "v", estimates.HEAVY_HITTER_MIN_SHARE
    )
    assert {row[0]: row[1] for row in heavy_hitters.collect()} == pytest.approx(
        {"heavy": 5000, None: 13_000}, abs=1000
    )


def test_checksums_match_iff_record_sets_are_equal(spark, folder):
    records = defaultdict(lambda: (set(), set()))
    queries = [
        "site_key, person_key, identity FROM keyed_users",
        "home_site_id, id, identity FROM people",
    ]
    for side, query in enumerate(queries):
        for site, key, identity in run_query(folder, f"SELECT {query}"):
            records[site][side].add((key, *identity))
    checksums = profiles.site_checksums(spark, folder).collect()
    assert len(checksums) == len(records)
    for (
        site,
        origin_count,
        dest_count,
        origin_checksum,
        dest_checksum,
        in_sync,
    ) in checksums:
        origin, destination = records[site]
        assert (origin_count, dest_count) == (len(origin), len(destination))
        assert (origin_checksum is None, dest_checksum is None) == (
            not origin,
            not destination,
        )
        assert in_sync == (origin == destination) == (origin_checksum == dest_checksum)
