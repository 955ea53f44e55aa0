"""Approximate checks that use sketches and sampling to cost far less than a full audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tieout.operators import sketches
from tieout.operators.joins import semi_join
from tieout.operators.sampling import estimate_match_rate, is_sampled
from tieout.operators.stacking import union_sides, union_with_label
from tieout.workforce.tables import PERSON_ID_MAP, Tables
from tieout.workforce.users import (
    PERSON_ID_COL,
    USER_ID_COL,
    build_identity_comparison,
    persons,
    users,
)

SAMPLE_ONE_IN = 10
PAY_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# Report every value in at least 0.5% of rows and none below 0.25%. The midpoint allows for sketch error.
HEAVY_HITTER_MIN_SHARE = 0.00375


def key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many person IDs and email addresses exist in both systems."""
    tables = Tables(spark, data_dir)
    people_df = tables["person"]
    overlaps = {
        "person_id": sketches.estimate_key_overlap(
            users(tables).select(PERSON_ID_COL), people_df.select("id")
        ),
        "email": sketches.estimate_key_overlap(
            tables["app_user"].select("email_address"), people_df.select("email")
        ),
    }
    return union_with_label(overlaps, "key_name")


def certainly_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing users with a Bloom filter of destination IDs.

    Every returned user is missing, but false positives in the filter can hide a few others.
    """
    tables = Tables(spark, data_dir)
    user_keys_df = users(tables).select(
        USER_ID_COL, col(PERSON_ID_COL).alias("person_key")
    )
    return sketches.bloom_anti_join(
        user_keys_df, "person_key", tables["person"].select("id")
    )


def match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the user match rate from a sample, applying the same sampling filter to the ID lookup table."""
    tables = Tables(spark, data_dir)
    sampled_tables = tables.replacing(
        app_user=tables["app_user"].filter(is_sampled(col("id"), SAMPLE_ONE_IN)),
        id_lookup=tables["id_lookup"].filter(
            is_sampled(col(PERSON_ID_MAP.lookup_column), SAMPLE_ONE_IN)
        ),
    )
    sampled_users_df = users(sampled_tables)
    matching_people_df = semi_join(
        persons(tables), sampled_users_df.select(PERSON_ID_COL)
    )
    estimate_df = estimate_match_rate(
        build_identity_comparison(sampled_users_df, matching_people_df),
        tables["app_user"].count(),
    )
    return estimate_df.withColumnsRenamed(
        {"population": "users", "sampled": "sampled_users"}
    )


def pay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pay rate quantiles in both systems to detect unit or precision errors."""
    tables = Tables(spark, data_dir)
    quantile_dfs = (
        sketches.estimate_quantiles(tables[name], "pay_rate", PAY_PERCENTILES)
        for name in ("app_user", "person")
    )
    return union_sides(*quantile_dfs).withColumn(
        "pay_rate", col("pay_rate").cast("decimal(14,4)")
    )


def placeholder_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find email addresses frequent enough to cause a row explosion if email is used as the join key."""
    tables = Tables(spark, data_dir)
    return union_sides(
        sketches.find_heavy_hitters(
            tables["app_user"], "email_address", HEAVY_HITTER_MIN_SHARE
        ),
        sketches.find_heavy_hitters(tables["person"], "email", HEAVY_HITTER_MIN_SHARE),
    )
