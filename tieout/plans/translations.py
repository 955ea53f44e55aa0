"""Jobs that translate IDs using the ID lookup table and check its data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tieout.operators.graphs import cluster_links
from tieout.operators.stacking import union_with_label
from tieout.workforce.tables import COMPANY_ID_MAP, PERSON_ID_MAP, SITE_ID_MAP, Tables
from tieout.workforce.users import (
    COMPANY_ID_COL,
    PERSON_ID_COL,
    SITE_ID_COL,
    USER_ID_COL,
    users,
)

IDMAPS = {"user": PERSON_ID_MAP, "site": SITE_ID_MAP, "company": COMPANY_ID_MAP}

# The table and column that each ID mapping is applied to.
TRANSLATED_COLUMNS = {
    "user": ("app_user", "id"),
    "site": ("app_user", "org_unit_id"),
    "company": ("org_unit", "group_id"),
}


def lookup_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, trimmed lookup entries for the user, site and company ID mappings."""
    lookup = Tables(spark, data_dir).lookup
    entries_df = union_with_label(
        {name: lookup.entries(idmap) for name, idmap in IDMAPS.items()}, "lookup"
    )
    return entries_df.withColumnRenamed("source", "source_id")


def company_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each unit to its destination company ID using the earliest lookup entry."""
    tables = Tables(spark, data_dir)
    units_df = (
        tables["org_unit"]
        .select("id", "group_id")
        .toDF("origin_site_id", "origin_group_id")
    )
    return tables.lookup.translate(
        units_df, "origin_group_id", COMPANY_ID_MAP, into=COMPANY_ID_COL
    )


def person_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each user to their destination person ID using the latest lookup entry."""
    return users(Tables(spark, data_dir)).select(USER_ID_COL, PERSON_ID_COL)


def site_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each user to their destination site ID using the most frequent lookup value."""
    tables = Tables(spark, data_dir)
    users_df = tables["app_user"].select(col("id").alias(USER_ID_COL), "org_unit_id")
    return tables.lookup.translate(
        users_df, "org_unit_id", SITE_ID_MAP, into=SITE_ID_COL
    )


def conflicting_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find origin IDs that map to multiple destination IDs, with the result of each deduplication strategy."""
    lookup = Tables(spark, data_dir).lookup
    conflicts_df = union_with_label(
        {name: lookup.conflicts(idmap) for name, idmap in IDMAPS.items()}, "lookup"
    )
    return conflicts_df.withColumnRenamed("source", "source_id")


def unmapped_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unmapped rows for each ID mapping, with the first few unmapped values."""
    tables = Tables(spark, data_dir)
    unmapped_by_lookup = {
        name: tables.lookup.unmapped(tables[table], column, IDMAPS[name], order_by="id")
        for name, (table, column) in TRANSLATED_COLUMNS.items()
    }
    return union_with_label(unmapped_by_lookup, "lookup")


def id_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of users and people linked by conflicting entries, each to be repaired as a unit."""
    edges_df = (
        Tables(spark, data_dir).lookup.entries(PERSON_ID_MAP).select("source", "result")
    )
    return cluster_links(edges_df).toDF(USER_ID_COL, "cluster_id", "users", "persons")
