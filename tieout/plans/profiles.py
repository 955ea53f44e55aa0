"""Exact checks that need no row-level matching, for use before defining a mapping or running a full audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import profiling
from tieout.operators.control_totals import (
    compare_control_totals,
    compare_group_checksums,
    compute_subtotals,
)
from tieout.operators.stacking import union_sides
from tieout.workforce.tables import SITE_ID_MAP, Tables
from tieout.workforce.users import (
    IDENTITY_COLS,
    PERSON_ID_COL,
    SITE_ID_COL,
    get_persons_with_site,
    get_users_with_site,
)

NATURAL_KEY_COLUMNS = ("org_unit_id", "email_address", "first_name", "last_name")
USER_TEXT_COLUMNS = (
    "email_address",
    "first_name",
    "last_name",
    "is_active",
    "org_name",
)
PERSON_TEXT_COLUMNS = (
    "email",
    "first_name",
    "last_name",
    "active_flag",
    "organisation_name",
)


def site_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare headcount and total pay rate per site between the two systems."""
    tables = Tables(spark, data_dir)
    unit_totals_df = compute_subtotals(tables["app_user"], "org_unit_id", "pay_rate")
    origin_df = tables.lookup.translate(
        unit_totals_df, "org_unit_id", SITE_ID_MAP, into=SITE_ID_COL
    )
    destination_df = compute_subtotals(
        get_persons_with_site(tables, "pay_rate"), SITE_ID_COL, "pay_rate"
    )
    return compare_control_totals(
        origin_df, destination_df, SITE_ID_COL
    ).withColumnsRenamed(
        {
            "origin_sum": "origin_pay",
            "dest_sum": "dest_pay",
            "difference": "pay_difference",
        }
    )


def site_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-site checksums between systems, so that only sites that differ need a row-level audit."""
    tables = Tables(spark, data_dir)
    return compare_group_checksums(
        get_users_with_site(tables).select(SITE_ID_COL, PERSON_ID_COL, *IDENTITY_COLS),
        get_persons_with_site(tables),
        SITE_ID_COL,
    )


def text_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile migrated text columns in both systems to detect truncation, missing values and frequent placeholders."""
    tables = Tables(spark, data_dir)
    side_dfs = (
        tables["app_user"].withColumnRenamed("email_address", "email"),
        tables["person"],
    )
    return union_sides(
        *(
            profiling.profile_columns(df.select(*IDENTITY_COLS, "notes"))
            for df in side_dfs
        )
    )


def key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each combination of the user table's natural key columns as a candidate key."""
    return profiling.profile_candidate_keys(
        Tables(spark, data_dir)["app_user"], NATURAL_KEY_COLUMNS
    )


def mapping_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a person column and mapping rule for each user column, based on their values."""
    tables = Tables(spark, data_dir)
    return profiling.suggest_mapping(
        tables["app_user"].select(*USER_TEXT_COLUMNS),
        tables["person"].select(*PERSON_TEXT_COLUMNS),
    )
