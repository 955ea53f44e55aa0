"""Tests for the ML models, including evaluation on holdout users."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.support import run_query, to_multiset, database, rows_of
from tieout.learning import linkage
from tieout.learning.families import defect_families
from tieout.learning.linkage import link_records
from tieout.plans import predictions
from tieout.storage.scratch import materialise

HOLDOUT_SQL = "FROM user_audit WHERE user_id % 5 = 0"


@pytest.fixture(scope="module")
def without_held_out_entries(medium_data, tmp_path_factory):
    """Copy the input tables in a different row order, with holdout users removed from the ID lookup."""
    data_dir = tmp_path_factory.mktemp("blind")
    db = database(medium_data)
    db.sql("FROM id_lookup WHERE src_user_id % 5 <> 0").write_parquet(
        str(data_dir / "id_lookup.parquet")
    )
    for name in ("app_user", "person"):
        db.sql(f"FROM {name} ORDER BY hash(id)").write_parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


def test_linkage_recovers_holdout_ids_without_label_leakage(
    spark, medium_data, without_held_out_entries
):
    links = rows_of(predictions.rebuilt_links(spark, medium_data))
    true_ids = dict(
        run_query(
            medium_data, f"SELECT user_id, person_id {HOLDOUT_SQL} AND actual NOT NULL"
        )
    )
    assert (
        sum(user in true_ids and true_ids[user] == person for user, person, _ in links)
        >= 0.98 * len(true_ids)
        > 500
    )
    assert sorted(links) == sorted(
        rows_of(predictions.rebuilt_links(spark, without_held_out_entries))
    )


def test_linkage_prefers_unlinked_record_among_duplicates(table):
    schema = "id long, name string, badge int"
    ids = range(60)
    origin = table(
        schema,
        *[(row_id, f"name {row_id // 2}", None) for row_id in ids],
        (99, None, 0),
    )
    destination = table(
        schema, *[(-row_id, f"name {row_id // 2}", 0) for row_id in ids]
    )
    known_links = table(
        "old long, new long",
        *[(row_id, -row_id) for row_id in ids if row_id not in (2, 5)],
    )
    links = link_records(
        origin,
        destination,
        known_links,
        [["name"], ["badge"]],
        lambda a, b: [a["name"] == b["name"]],
    )
    predicted_ids = {row.origin_id: row.dest_id for row in links.collect()}
    assert (predicted_ids[2], predicted_ids[5], predicted_ids[99]) == (-2, -5, None)


@pytest.mark.parametrize("copies", [3, 10_000])
def test_linkage_matches_unlinked_and_distinct_records_in_large_block(
    spark, table, copies
):
    schema = "id long, name string, town string"
    people = [(n, f"name {n // 3}", "town") for n in range(90)]
    people += [(n, "crowd", "town") for n in range(100, 100 + copies)]
    people += [(n, "crowd", f"town {n}") for n in range(-9, 0)]
    holdout_ids = [4, 99 + copies, *range(-9, 0)]
    known_links = table(
        "old long, new long", *[(n, n + 7) for n, *_ in people if n not in holdout_ids]
    )
    destination = table(schema, *[(n + 7, *fields) for n, *fields in people])
    links = link_records(
        table(schema, *people),
        destination,
        known_links,
        [["name"]],
        lambda a, b: [a[f] == b[f] for f in ("name", "town")],
    )
    assert to_multiset(
        links.filter(col("origin_id").isin(holdout_ids)).drop("score")
    ) == to_multiset((n, n + 7) for n in holdout_ids)


def test_linkage_materializes_candidates_only_for_required_blocks(table, monkeypatch):
    row_counts = Counter()

    def materialise_spy(df, purpose):
        materialized_df = materialise(df, purpose)
        row_counts[purpose] += materialized_df.count()
        return materialized_df

    monkeypatch.setattr(linkage, "materialise", materialise_spy)
    schema = "id long, name string, badge int, desk int"
    fields = ("name", "badge", "desk")
    origin = table(
        schema, *[(n, f"name {n}" if n else "renamed", n, n) for n in range(100)]
    )
    destination = table(schema, *[(n + 7, f"name {n}", n, n) for n in range(100)])
    known_links = table("old long, new long", *[(n, n + 7) for n in range(10, 100)])
    blocking_keys = [[name] for name in fields]
    links = link_records(
        origin,
        destination,
        known_links,
        blocking_keys,
        lambda a, b: [a[name] == b[name] for name in fields],
    )
    assert to_multiset(links.drop("score")) == to_multiset(
        (n, n + 7) for n in range(100)
    )
    # Blocking on name resolves 99 rows; the renamed row falls back to the badge and desk blocks.
    assert row_counts["offers"] == 99 + 2


def test_risk_ranks_failed_users_higher_without_label_leakage(
    spark, medium_data, without_held_out_entries
):
    risks = predictions.failure_risk(spark, medium_data).collect()
    negatives, positives = (
        sorted(row.risk for row in risks if row.failed == label)
        for label in (False, True)
    )
    u_statistic = (
        sum(
            bisect_left(negatives, risk) + bisect_right(negatives, risk)
            for risk in positives
        )
        / 2
    )
    assert u_statistic / (len(positives) * len(negatives)) >= 0.8
    masked_risks_df = predictions.failure_risk(spark, without_held_out_entries)
    assert sorted(row[:2] for row in risks) == sorted(
        rows_of(masked_risks_df.select("user_id", "risk"))
    )


@pytest.mark.parametrize("data", ["messy_data", "empty_data"])
def test_each_holdout_user_gets_exactly_one_prediction(spark, request, data):
    data_dir = request.getfixturevalue(data)
    labels = run_query(
        data_dir,
        f"SELECT user_id, bool_and(reconciliation_status <> 'MATCH') {HOLDOUT_SQL} GROUP BY 1",
    )
    risks = predictions.failure_risk(spark, data_dir).collect()
    assert to_multiset((row.user_id, row.failed) for row in risks) == to_multiset(
        labels
    )
    assert all(0 <= row.risk <= 1 for row in risks)
    links = predictions.rebuilt_links(spark, data_dir).collect()
    assert sorted(row.user_id for row in links) == sorted(dict(labels))
    assert all(
        row.score is None if row.person_id is None else 0 <= row.score <= 1
        for row in links
    )


@pytest.mark.parametrize("data", ["messy_data", "empty_data"])
def test_defect_families_cover_all_mismatched_cells(spark, request, data):
    data_dir = request.getfixturevalue(data)
    mismatches = run_query(
        data_dir,
        "SELECT expected, actual FROM user_audit WHERE reconciliation_status = 'MISMATCH'",
    )
    sizes = [
        row.cells
        for row in predictions.defect_families(spark, data_dir)
        .orderBy("family")
        .collect()
    ]
    assert sizes == sorted(sizes, reverse=True)
    assert sum(sizes) == sum(
        expected != actual for pair in mismatches for expected, actual in zip(*pair)
    )


def test_distinct_defects_cluster_into_separate_families(table):
    # Corrupt synthetic names with four defect types, each affecting a different number of rows.
    corruptions = {
        40: str.upper,
        30: lambda name: name[:8],
        20: lambda name: name.replace("é", "?"),
        10: lambda name: None,
    }
    names = [f"Renée Long{'o' * i}name" for i in range(40)]
    cells = [
        ("last_name", name, corrupt(name))
        for count, corrupt in corruptions.items()
        for name in names[:count]
    ]
    families = defect_families(
        table("column_name string, expected string, actual string", *cells), families=4
    )
    assert rows_of(families.select("cells", "unexplained_share")) == [
        (40, 0.0),
        (30, 0.0),
        (20, 1.0),
        (10, 0.0),
    ]
    assert "fewer_non_ascii" in families.filter(col("cells") == 20).first().traits
