"""Jobs that locate audit discrepancies and diagnose their root causes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from tieout.functions.text import strip_to_null
from tieout.operators import columns, differences, integrity, sampling, scoring
from tieout.operators.compare import Sides
from tieout.operators.counting import count_by_row
from tieout.operators.graphs import compute_shortest_paths
from tieout.session import concurrently
from tieout.workforce import causes, datasets
from tieout.workforce.destination import get_active_links
from tieout.workforce.origin import get_unit_companies
from tieout.workforce.tables import COMPANY_ID_MAP, SITE_ID_MAP, Tables
from tieout.workforce.users import (
    COMPANY_ID_COL,
    IDENTITY_COLS,
    PERSON_ID_COL,
    SITE_ID_COL,
    USER_ID_COL,
    build_identity_comparison,
    find_duplicate_users,
    persons,
    user_audit,
    users,
)

SAMPLE_PER_STATUS = 50

# Maps each parent table to the foreign key columns that reference its ID.
FOREIGN_KEYS = {
    "org_unit": ("app_user.org_unit_id", "unit_setting.org_unit_id"),
    "org_group": (
        "person.home_site_id",
        "person.group_id",
        "org_group_map.related_group_id",
        "group_setting.group_id",
    ),
}


def mismatch_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell that differs between a user and their person record, with the likely cause."""
    mismatches_df = differences.find_mismatched_cells(
        user_audit(Tables(spark, data_dir))
    )
    return mismatches_df.withColumn(
        "cause", differences.classify_mismatch(col("expected"), col("actual"))
    )


def mismatch_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that mismatch together, to distinguish systematic load errors from isolated edits."""
    patterns_df = differences.find_mismatch_patterns(
        user_audit(Tables(spark, data_dir)), USER_ID_COL
    )
    return patterns_df.withColumnsRenamed(
        {"origin_rows": "users", "example": "example_user_id"}
    )


def column_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the match rate of each copied user column, to help prioritize fixes to the load."""
    tables = Tables(spark, data_dir)
    copied_cols = ["pay_rate", "weekly_hours", "skills", "notes"]
    expected_df = users(tables, *copied_cols, col("created_date").alias("hire_date"))
    actual_df = persons(tables, *copied_cols, "hire_date")
    return columns.compute_column_match_rates(
        Sides(
            expected_df,
            actual_df,
            [PERSON_ID_COL],
            [*IDENTITY_COLS, *copied_cols, "hire_date"],
        )
    )


def site_substitutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find value substitutions that recur across sites, such as defaulted or recoded time zones."""
    return columns.find_recurring_substitutions(
        datasets.SITES.sides(Tables(spark, data_dir)), min_keys=2
    )


def missing_user_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each user missing from the destination by root cause."""
    return causes.classify_missing_users(Tables(spark, data_dir))


def extra_person_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unexpected person in the destination by root cause."""
    return causes.classify_extra_people(Tables(spark, data_dir))


def probably_rekeyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing users who were likely migrated under a different ID."""
    return causes.find_likely_rekeyed_users(Tables(spark, data_dir))


def scorecard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the user audit scorecard by site, by company and overall, so each can be signed off separately."""
    tables = Tables(spark, data_dir)

    def aggregate_counts() -> DataFrame:
        """Aggregate before translating IDs so that large sites do not skew the lookup joins."""
        sides = build_identity_comparison(
            users(tables, "org_unit_id"), persons(tables, "home_site_id", "group_id")
        )
        return scoring.sum_counts(
            count_by_row(sides), by=["org_unit_id", "home_site_id", "group_id"]
        )

    counts_df, _ = concurrently(
        spark,
        aggregate_counts,
        lambda: tables.lookup.prepare(SITE_ID_MAP, COMPANY_ID_MAP),
    )
    counts_df = counts_df.join(get_unit_companies(tables), "org_unit_id", "left")
    counts_df = tables.lookup.translate(
        counts_df, "org_unit_id", SITE_ID_MAP, into=SITE_ID_COL
    )
    counts_df = tables.lookup.translate(
        counts_df, "origin_group_id", COMPANY_ID_MAP, into=COMPANY_ID_COL
    )
    resolved_df = counts_df.withColumns(
        {
            SITE_ID_COL: coalesce(SITE_ID_COL, "home_site_id"),
            COMPANY_ID_COL: coalesce(COMPANY_ID_COL, "group_id"),
        }
    )
    return scoring.rollup_scorecards(
        resolved_df, {"company": COMPANY_ID_COL, "site": SITE_ID_COL}
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find person IDs that violate the one-to-one mapping, with the join fan-out each causes in the user audit."""
    return integrity.find_duplicate_keys(user_audit(Tables(spark, data_dir)))


def duplicate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate users by name and email, ignoring case and padding, to avoid migrating anyone twice."""
    return find_duplicate_users(Tables(spark, data_dir))


def orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in both systems and in the ID lookup table."""
    tables = Tables(spark, data_dir)

    def select_column(qualified_name: str) -> DataFrame:
        table_name, col_name = qualified_name.split(".")
        return tables[table_name].select(col_name)

    lookup_refs = {
        "id_lookup.dest_person_id": tables["id_lookup"].select(
            strip_to_null("dest_person_id")
        )
    }
    orphans_df = integrity.find_orphans(lookup_refs, tables["person"].select("id"))
    for parent_table, child_cols in FOREIGN_KEYS.items():
        child_refs = {
            qualified_name: select_column(qualified_name)
            for qualified_name in child_cols
        }
        orphans_df = orphans_df.union(
            integrity.find_orphans(child_refs, tables[parent_table].select("id"))
        )
    return orphans_df


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample, stratified by status, for manual sign-off."""
    return sampling.sample_for_review(
        user_audit(Tables(spark, data_dir)), USER_ID_COL, SAMPLE_PER_STATUS
    )


def group_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all descendants of each destination group; a group that is its own descendant indicates a cycle."""
    return compute_shortest_paths(get_active_links(Tables(spark, data_dir)))
