"""Tests that jobs scan each table and run each expensive join once, across all of their query plans."""

import re

import pytest

from tests.support import rows_of
from tieout.functions.status import STATUS_COLUMN
from tieout.operators.compare import Sides
from tieout.plans import findings, reconciliations
from tieout.sinks.reports import materialize_reconciled_rows
from tieout.workforce.tables import PERSON_ID_MAP, Tables


def multi_column_scans(plans, table_name):
    """Count a table's multi-column scans, which excludes the key-only sampling used to detect skew."""
    return len(
        re.findall(rf"FileScan parquet \[[^\]]*,.*/{table_name}\.parquet", plans)
    )


@pytest.mark.parametrize(
    "job",
    [
        reconciliations.profiles,
        reconciliations.employees,
        reconciliations.user_statuses,
        findings.scorecard_rollup,
        findings.review_sample,
    ],
    ids=lambda job: job.__name__,
)
def test_scans_each_side_once_and_outer_joins_only_for_row_level_output(
    spark, small_data, plans_of, settings, job
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plans = plans_of(lambda: job(spark, small_data).collect())
    assert (
        multi_column_scans(plans, "app_user"),
        multi_column_scans(plans, "person"),
    ) == (1, 1)
    assert plans.count("FullOuter") == (
        job in (reconciliations.profiles, reconciliations.employees)
    )


def test_report_rows_are_sorted_without_writing_join_output(table, plans_of):
    expected_df = table(
        "k string, v string", ("c", "gone"), ("a", "same"), ("b", "old")
    )
    actual_df = table("k string, v string", ("b", "new"), ("b", "old"), ("a", "same"))
    results = []
    plans = plans_of(
        lambda: results.append(
            materialize_reconciled_rows(Sides(expected_df, actual_df, ["k"], ["v"]))
        )
    )
    expected_statuses = [
        ("a", "MATCH"),
        ("b", "MATCH"),
        ("b", "MISMATCH"),
        ("c", "MISSING_IN_DEST"),
    ]
    assert rows_of(results[0].select("k", STATUS_COLUMN)) == expected_statuses
    assert (
        plans.count("FullOuter"),
        plans.count("InsertIntoHadoopFsRelationCommand"),
    ) == (1, 0)


def test_reload_reuses_translations_unless_id_lookup_changes(
    spark, table, plans_of, tmp_path
):
    def make_id_lookup(person_id):
        return table(
            "ord long, src_user_id long, dest_person_id string", (1, 7, person_id)
        )

    def translate_ids(tables):
        return rows_of(
            tables.lookup.translate(
                table("id long", (7,)), "id", PERSON_ID_MAP, "person"
            )
        )

    tables = Tables(spark, str(tmp_path)).replacing(id_lookup=make_id_lookup("A"))
    reloaded = tables.replacing(person=table("id string"))
    assert translate_ids(tables) == [(7, "A")]
    assert "InsertIntoHadoopFsRelationCommand" not in plans_of(
        lambda: translate_ids(reloaded)
    )
    assert translate_ids(reloaded) == [(7, "A")]
    assert translate_ids(reloaded.replacing(id_lookup=make_id_lookup("B"))) == [
        (7, "B")
    ]
