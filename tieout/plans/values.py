"""Queries that apply the normalization rules and canonical string formats to origin and destination values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tieout.functions.canonical import stringify_columns
from tieout.functions.digests import fingerprint
from tieout.functions.rules import strip_prefix
from tieout.operators.profiling import profile_flag_values
from tieout.operators.stacking import union_sides
from tieout.workforce.tables import Tables

TYPED_COLUMNS = (
    "id",
    "org_unit_id",
    "is_demo",
    "end_date",
    "extracted_at",
    "pay_rate",
    "weekly_hours",
    "skills",
)
FINGERPRINTED_COLUMNS = ("email_address", "first_name", "last_name", "notes")


def active_flag_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct active flag values in each system and whether they evaluate to true."""
    tables = Tables(spark, data_dir)
    return union_sides(
        profile_flag_values(tables["app_user"], "is_active"),
        profile_flag_values(tables["person"], "active_flag"),
    )


def unprefixed_group_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each destination group's name with and without its load prefix."""
    groups = Tables(spark, data_dir)["org_group"]
    return groups.select(
        "id", "group_name", strip_prefix("group_name").alias("clean_name")
    )


def users_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each user's typed columns to the canonical strings used for audit comparisons."""
    tables = Tables(spark, data_dir)
    org_units = tables["org_unit"].select(col("id").alias("org_unit_id"), "is_demo")
    return stringify_columns(
        tables["app_user"].join(org_units, "org_unit_id", "left").select(*TYPED_COLUMNS)
    )


def user_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a row hash per user that can be stored and later compared instead of the raw values."""
    return Tables(spark, data_dir)["app_user"].select(
        "id", fingerprint(FINGERPRINTED_COLUMNS).alias("row_hash")
    )
