"""Tests for ID translation, conforming, comparison and scoring, using inline test data."""

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col, lit

from tests import by_hand
from tests.support import to_multiset, executed_plan, rows_of
from tieout import (
    ColumnRule,
    IdMap,
    Lookup,
    Mapping,
    MappingError,
    SchemaError,
    TranslationError,
    align_sides,
    compare,
    conform,
    count_by_key,
    reconcile,
    scorecard,
    status_summary,
)
from tieout.functions.status import STATUS_COLUMN
from tieout.operators.columns import find_recurring_substitutions
from tieout.operators.counting import count_by_row, flag_matched_rows
from tieout.operators.scope import exclude_ids, include_ids
from tieout.operators.scoring import count_statuses, rollup_scorecards
from tieout.storage.tables import create_small_df

KEY_RULE = ColumnRule("id", "id", is_key=True)
COUNTS_SCHEMA = "matches long, mismatches long, missing long, extra long"
STAFF_MAPPING = Mapping(
    ColumnRule(
        "number",
        "staff_id",
        "idmap",
        is_key=True,
        apply_on="SOURCE",
        idmap=IdMap("old", "new"),
    ),
    ColumnRule("working", "active", "bool_to_int"),
    ColumnRule("home", "site", "strip_prefix", apply_on="TARGET"),
    ColumnRule("mail", "email"),
)


@pytest.fixture
def staff(table):
    origin = table(
        "number long, working boolean, home string, mail string",
        (1, True, "Elm ", "a@x.example"),
        (2, False, "Elm", "b@x.example"),
        (3, True, "Elm", None),
        (4, True, "Elm", "d@x.example"),
    )
    destination = table(
        "` STAFF_ID` string, active int, site string, email string, unmapped int",
        ("S1", 1, "Load1_Elm", "a@x.example", 0),
        ("S2", 0, "Load1_Elm", "B@x.example", 0),
        ("S9", 1, "Load1_Elm", "z@x.example", 0),
    )
    lookup = Lookup(
        table(
            "old string, new string",
            (" 1", "S1 "),
            ("1", "S1"),
            ("2", "S2"),
            ("3", "S3"),
            ("04", "S4"),
        )
    )
    return reconcile(origin, destination, STAFF_MAPPING, lookup)


def test_reconcile_applies_all_rule_types(staff):
    assert staff.columns == [
        *(
            "staff_id",
            "_origin_number",
            "_origin_working",
            "_origin_home",
            "_origin_mail",
        ),
        *("active_expected", "site_expected", "email_expected", "_hash_expected"),
        *(
            "active_actual",
            "site_actual",
            "email_actual",
            "_hash_actual",
            STATUS_COLUMN,
        ),
    ]
    hashes_match = col("_hash_expected") == col("_hash_actual")
    assert set(
        rows_of(
            staff.select(
                "staff_id",
                "_origin_working",
                "_origin_home",
                hashes_match,
                STATUS_COLUMN,
            )
        )
    ) == {
        ("S1", "True", "Elm ", True, "MATCH"),
        ("S2", "False", "Elm", False, "MISMATCH"),
        ("S3", "True", "Elm", None, "MISSING_IN_DEST"),
        (None, "True", "Elm", None, "MISSING_IN_DEST"),
        ("S9", None, None, None, "EXTRA_IN_DEST"),
    }


def test_summary_and_scorecard_of_reconciled_rows(staff):
    summary = [
        ("MATCH", 1),
        ("MISMATCH", 1),
        ("MISSING_IN_DEST", 2),
        ("EXTRA_IN_DEST", 1),
    ]
    assert rows_of(status_summary(staff)) == summary
    assert rows_of(scorecard(count_statuses(staff))) == [
        ("Failed", 1, 1, 2, 1, 5, 20.0)
    ]


def test_reconcile_plan_has_no_python_udfs_unused_hashes_or_cross_joins(staff):
    plan = executed_plan(staff.select(STATUS_COLUMN))
    assert not [
        keyword
        for keyword in ("Python", "sha2", "NestedLoop", "Cartesian")
        if keyword in plan
    ]


cells = strategies.sampled_from([None, "", "a", "A", "||"])
cell_pairs = strategies.tuples(cells, cells)
sides = strategies.lists(strategies.tuples(cell_pairs, cell_pairs), max_size=40)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(sides, sides)
def test_rows_and_counts_match_reference_implementation(spark, expected, actual):
    actual = actual + expected[::2]
    schema = "k1 string, k2 string, v1 string, v2 string"
    dfs = [
        create_small_df(spark, [key + values for key, values in side], schema)
        for side in (expected, actual)
    ]
    aligned = align_sides(*dfs, keys=["k1", "k2"])
    reference_rows = by_hand.statuses(expected, actual)
    nulls = (None, None)
    assert to_multiset(
        compare(aligned).drop("_hash_expected", "_hash_actual")
    ) == to_multiset(
        (*key, *(left or nulls), *(right or nulls), status)
        for key, left, right, status in reference_rows
    )
    for count_fn in (
        count_by_key,
        count_by_row,
        lambda aligned_sides: count_by_row(aligned_sides, max_rows_per_key=1),
    ):
        assert rows_of(scorecard(count_fn(aligned))) == [
            by_hand.scorecard(row[-1] for row in reference_rows)
        ]
    assert to_multiset(flag_matched_rows(aligned, "intact")) == to_multiset(
        (*row[0], *row[1], row in actual) for row in expected
    )


def test_keys_and_values_are_compared_as_strings(table):
    expected = table("k long, v long", (1, 1), (2, 1))
    actual = table("K string, V double", ("01", 1.0), ("2", 1.0))
    aligned = align_sides(expected, actual, ["k"])
    statuses = {("1", "MISSING_IN_DEST"), ("01", "EXTRA_IN_DEST"), ("2", "MISMATCH")}
    assert set(rows_of(compare(aligned).select("k", STATUS_COLUMN))) == statuses
    assert rows_of(scorecard(count_by_key(aligned))) == [("Failed", 0, 1, 1, 1, 3, 0.0)]


def test_null_safe_key_matching_can_be_disabled(table):
    df = table("k string", (None,), (None,))
    assert to_multiset(compare(align_sides(df, df, ["k"])).select(STATUS_COLUMN)) == {
        ("MATCH",): 4
    }
    unmatched_df = compare(align_sides(df, df, ["k"]), null_keys_match=False)
    assert to_multiset(unmatched_df.select(STATUS_COLUMN)) == {
        ("MISSING_IN_DEST",): 2,
        ("EXTRA_IN_DEST",): 2,
    }


def test_pair_counts_exceed_32_bits_without_materializing_pairs(spark):
    df = spark.range(100_000).select(
        lit(None).cast("string").alias("k"), (col("id") % 2).alias("v")
    )
    counts = count_by_key(align_sides(df, df, ["k"])).first()
    assert (counts.matches, counts.mismatches) == (5 * 10**9, 5 * 10**9)


def test_substitutions_only_count_keys_with_one_distinct_value_per_side(table):
    expected = table(
        "k int, v string",
        *[(key, "EST") for key in (1, 1, 2, 3, 4, 5)],
        (6, None),
        (7, None),
        (8, "a"),
    )
    actual = table(
        "k int, v string",
        *[(key, "UTC") for key in (1, 2, 3, 6, 7, 8)],
        (3, None),
        (4, "EST"),
    )
    substitutions = find_recurring_substitutions(
        align_sides(expected, actual, ["k"]), min_keys=2
    )
    assert to_multiset(substitutions) == to_multiset(
        [("v", "EST", "UTC", 2), ("v", None, "UTC", 2)]
    )
    assert find_recurring_substitutions(
        align_sides(expected, actual, ["k", "v"]), min_keys=1
    ).isEmpty()


def test_column_names_support_special_characters(table):
    mapping = Mapping(
        ColumnRule("a.b", "key `1`", is_key=True),
        ColumnRule("pay group", "x.y", "bool_to_int"),
    )
    origin = table("`a.b` int, `Pay Group` string", (1, "true"))
    reconciled = reconcile(origin, origin.toDF("key `1`", "x.y"), mapping)
    assert reconciled.columns[:4] == [
        "key `1`",
        "_origin_a.b",
        "_origin_pay group",
        "x.y_expected",
    ]
    assert reconciled.first()[STATUS_COLUMN] == "MATCH"


def test_missing_key_column_defaults_to_empty_string_with_warning(table, caplog):
    aligned = align_sides(
        table("a int", (1,)), table("a int, b string", (1, ""), (1, None)), ["a", "b"]
    )
    assert "expected side lacks the key column 'b'" in caplog.text
    assert set(rows_of(compare(aligned).select("b", STATUS_COLUMN))) == {
        ("", "MATCH"),
        (None, "EXTRA_IN_DEST"),
    }


def test_align_sides_requires_join_key_and_all_compared_columns(table):
    with pytest.raises(MappingError):
        align_sides(table("a int"), table("a int"), [])
    with pytest.raises(SchemaError, match="compared column 'b'"):
        align_sides(table("a int, b int"), table("a int"), ["a"])


@pytest.mark.parametrize(
    ("apply_on", "origin", "destination"),
    [("BOTH", "ELM", "ELM"), ("SOURCE", "ELM", " l_Elm"), ("TARGET", "L_ELM", "ELM")],
)
def test_rule_respects_apply_on(table, apply_on, origin, destination):
    mapping = Mapping(
        ColumnRule("n", "n", "strip_prefix", is_key=True, apply_on=apply_on)
    )
    df = table("n string", (" l_Elm",))
    assert [
        conform(df, mapping, side).first().n for side in ("Origin", "destination")
    ] == [origin, destination]


def test_missing_column_defaults_to_null_before_rule_is_applied(table, caplog):
    mapping = Mapping(
        KEY_RULE, ColumnRule("flag", "flag", "bool_to_int"), ColumnRule("note", "note")
    )
    conformed = conform(table("id int", (1,)), mapping, "origin", audit_trail=True)
    assert rows_of(conformed) == [("1", "0", None, "1", "", "")]
    assert "'flag'" in caplog.text and "'note'" in caplog.text


def test_conform_rejects_invalid_input(table):
    with pytest.raises(SchemaError, match="destination lacks the key"):
        conform(table("email string"), STAFF_MAPPING, "destination")
    with pytest.raises(SchemaError, match="collide"):
        conform(table("id int, `ID ` int"), Mapping(KEY_RULE), "origin")
    with pytest.raises(TranslationError, match="needs a lookup"):
        conform(table("number int"), STAFF_MAPPING, "origin")
    with pytest.raises(MappingError, match="Unknown Side"):
        conform(table("id int"), Mapping(KEY_RULE), "left")


@pytest.mark.parametrize(
    ("dedupe", "results"), [("first", "AZ"), ("last", "CY"), ("most_common", "BZ")]
)
def test_lookup_deduplication_strategies(table, dedupe, results):
    entries = [
        (1, "A"),
        (1, "B"),
        (1, " B"),
        (1, "C"),
        (1, " "),
        (2, "Z"),
        (2, "Y"),
        (None, "N"),
    ]
    lookup_df = table(
        "old int, new string, line int",
        *[(*entry, line) for line, entry in enumerate(entries)][::-1],
    )
    ids = table("id long", (1,), (2,), (3,), (None,))
    translated = Lookup(lookup_df, "line").translate(
        ids, "id", IdMap("OLD", "new", dedupe), into="result"
    )
    assert to_multiset(translated) == to_multiset(
        [(1, results[0]), (2, results[1]), (3, None), (None, None)]
    )


@pytest.mark.parametrize(
    ("idmap", "message"),
    [
        (IdMap("old", "new"), "several values"),
        (IdMap("old", "new", "last"), "order column"),
        (IdMap("old", "x"), "no column"),
    ],
)
def test_ambiguous_or_misconfigured_lookup_raises(table, idmap, message):
    with pytest.raises(TranslationError, match=message):
        Lookup(table("old int, new string", (1, "A"), (1, "B"))).translation(idmap)


@pytest.mark.parametrize(
    ("counts", "outcome", "percentage"),
    [
        ([(3, 0, 0, 1)], "Passed", 75.0),
        ([(9999, 1, 0, 0)], "Failed", 100.0),
        ([], "Passed", 0.0),
    ],
)
def test_only_mismatched_and_missing_rows_fail_a_dataset(
    table, counts, outcome, percentage
):
    assert rows_of(
        scorecard(table(COUNTS_SCHEMA, *counts)).select("outcome", "match_pct")
    ) == [(outcome, percentage)]


def test_rollup_of_empty_input_returns_grand_total_row(table):
    rollup_df = rollup_scorecards(
        table(f"site string, {COUNTS_SCHEMA}"), {"site": "site"}
    )
    assert rows_of(rollup_df) == [("all", None, "Passed", 0, 0, 0, 0, 0, 0.0)]


@pytest.mark.parametrize("as_table", [False, True])
@pytest.mark.parametrize(
    ("ids", "inside", "outside"),
    [([1, 1, None], [1], [2, None]), ([], [], [1, 2, None])],
)
def test_id_filters_ignore_nulls_and_duplicates_in_id_list(
    table, as_table, ids, inside, outside
):
    df = table("id int", (1,), (2,), (None,))
    filter_ids = table("other long", *zip(ids)) if as_table else ids
    assert to_multiset(include_ids(df, "id", filter_ids)) == to_multiset(zip(inside))
    assert to_multiset(exclude_ids(df, "id", filter_ids)) == to_multiset(zip(outside))
