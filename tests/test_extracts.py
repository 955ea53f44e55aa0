"""Test the sort order and scope parameters of extracts."""

from datetime import date

import pytest

from tests.support import to_multiset, executed_plan, rows_of
from tieout.plans import extracts
from tieout.workforce.scope import Scope


@pytest.mark.parametrize(
    ("job", "order"),
    [
        (extracts.departments_origin, ["origin_group_id"]),
        (extracts.departments_destination, ["dest_org_id", "dept_name"]),
        (extracts.employees_origin, ["employee_id"]),
        (extracts.employees_destination, ["dest_site_id", "email"]),
        (extracts.time_off_reasons_origin, ["reason_value"]),
    ],
)
def test_extracts_are_sorted_with_nulls_first(spark, messy_data, job, order):
    sort_keys = [
        [(row[name] is not None, row[name]) for name in order]
        for row in job(spark, messy_data).collect()
    ]
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    ("job", "parameter", "column"),
    [
        (extracts.departments_origin, "origin_companies", "origin_group_id"),
        (extracts.departments_destination, "destination_companies", "dest_org_id"),
        (extracts.employees_origin, "origin_units", "org_unit_id"),
        (extracts.employees_destination, "destination_sites", "dest_site_id"),
        (extracts.sites_origin, "origin_units", "origin_site_id"),
        (extracts.feature_flags_origin, "origin_units", "origin_site_id"),
        (extracts.feature_flags_destination, "destination_sites", "dest_site_id"),
        (extracts.flsa_codes_origin, "origin_units", "origin_site_id"),
        (extracts.flsa_codes_destination, "destination_sites", "dest_site_id"),
        (extracts.time_off_reasons_origin, "origin_companies", "origin_group_id"),
        (extracts.time_off_reasons_destination, "destination_companies", "dest_org_id"),
    ],
)
def test_extract_is_filtered_by_scope_ids(spark, small_data, job, parameter, column):
    all_rows = job(spark, small_data).collect()
    selected_id = all_rows[0][column]
    filtered_df = job(spark, small_data, Scope(**{parameter: [selected_id]}))
    assert to_multiset(filtered_df) == to_multiset(
        row for row in all_rows if row[column] == selected_id
    )
    assert job(spark, small_data, Scope(**{parameter: []})).isEmpty()


def test_employee_extract_applies_date_filters_and_exclusions(spark, small_data):
    def get_employee_ids(**scope_kwargs):
        return {
            row.employee_id
            for row in extracts.employees_origin(
                spark, small_data, Scope(**scope_kwargs)
            ).collect()
        }

    default_ids = get_employee_ids()
    assert get_employee_ids(excluded_users=[min(default_ids), None]) == default_ids - {
        min(default_ids)
    }
    assert (
        get_employee_ids(created_by=date(2020, 1, 1))
        < default_ids
        < get_employee_ids(terminated_after=date(2000, 1, 1))
    )


def test_site_traversal_starts_from_scoped_companies(spark, small_data):
    assert (
        rows_of(
            extracts.sites_destination(
                spark, small_data, Scope(destination_companies=["nobody"])
            )
        )
        == []
    )


def test_unparseable_flsa_codes_are_reported(spark, messy_data, caplog):
    extracts.flsa_codes_origin(spark, messy_data)
    report = spark.read.parquet(caplog.messages[-1].rpartition(" ")[2])
    assert to_multiset(report) == to_multiset(
        extracts.unreadable_flsa_codes(spark, messy_data)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = executed_plan(extracts.employees_origin(spark, small_data))
    assert (
        "LessThanOrEqual(created_date" in plan
        and "IsNull(home_org_unit_id)" in plan
        and "notes" not in plan
    )
