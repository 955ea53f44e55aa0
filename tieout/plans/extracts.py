"""Jobs that produce the origin and destination extracts and analyze migration scope."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tieout.operators.scope import exclude_ids, include_ids
from tieout.storage.scratch import new_scratch_path, store
from tieout.workforce import destination, origin
from tieout.workforce.scope import FULL_MIGRATION_SCOPE, Scope
from tieout.workforce.tables import PERSON_ID_MAP, Tables

log = logging.getLogger(__name__)


def departments_origin(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_MIGRATION_SCOPE
) -> DataFrame:
    """Extract each origin company's department names, sorted by company and name."""
    return origin.departments(Tables(spark, data_dir), scope).orderBy(
        "origin_group_id", "dept_name"
    )


def departments_destination(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_MIGRATION_SCOPE
) -> DataFrame:
    """Extract each destination company's department names, sorted by company and name."""
    return destination.departments(Tables(spark, data_dir), scope).orderBy(
        "dest_org_id", "dept_name"
    )


def employees_origin(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_MIGRATION_SCOPE
) -> DataFrame:
    """Extract the employees in scope for migration, sorted by ID."""
    return origin.employees(Tables(spark, data_dir), scope).orderBy("employee_id")


def employees_destination(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_MIGRATION_SCOPE
) -> DataFrame:
    """Extract destination people, sorted by home site and email.

    Person ID breaks ties so that rows sharing both values can be spread across partitions.
    """
    return destination.employees(Tables(spark, data_dir), scope).orderBy(
        "dest_site_id", "email", "person_id"
    )


def sites_origin(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_MIGRATION_SCOPE
) -> DataFrame:
    """Extract the origin sites that are in use."""
    return origin.sites(Tables(spark, data_dir), scope)


def sites_destination(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_MIGRATION_SCOPE
) -> DataFrame:
    """Extract each destination company's sites, with their buildings and addresses."""
    return destination.sites(Tables(spark, data_dir), scope)


def feature_flags_origin(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_MIGRATION_SCOPE
) -> DataFrame:
    """Extract the enabled feature flags for each origin unit."""
    return origin.feature_flags(Tables(spark, data_dir), scope)


def feature_flags_destination(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_MIGRATION_SCOPE
) -> DataFrame:
    """Extract the state of the audited feature flag for each destination site."""
    return destination.feature_flags(Tables(spark, data_dir), scope)


def flsa_codes_origin(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_MIGRATION_SCOPE
) -> DataFrame:
    """Extract each origin site's overtime classes.

    Rows with an unparseable code are also written to a report, and a warning is logged.
    """
    tables = Tables(spark, data_dir)
    report_path = new_scratch_path(spark, "unreadable-flsa-codes")
    if invalid_count := store(
        origin.unreadable_flsa_codes(tables, scope), report_path
    ).count():
        log.warning(
            "%d overtime classes have a code that is no integer; they are listed in %s",
            invalid_count,
            report_path,
        )
    return origin.flsa_codes(tables, scope)


def unreadable_flsa_codes(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_MIGRATION_SCOPE
) -> DataFrame:
    """Find overtime classes with unparseable codes that must be corrected before migration."""
    return origin.unreadable_flsa_codes(Tables(spark, data_dir), scope)


def flsa_codes_destination(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_MIGRATION_SCOPE
) -> DataFrame:
    """Extract each destination site's overtime classes."""
    return destination.flsa_codes(Tables(spark, data_dir), scope)


def time_off_reasons_origin(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_MIGRATION_SCOPE
) -> DataFrame:
    """Extract each origin company's valid time-off reasons, sorted by reason and company."""
    return origin.time_off_reasons(Tables(spark, data_dir), scope).orderBy(
        "reason_value", "origin_group_id"
    )


def time_off_reasons_destination(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_MIGRATION_SCOPE
) -> DataFrame:
    """Extract each destination company's time-off reasons."""
    return destination.time_off_reasons(Tables(spark, data_dir), scope)


def employee_scope_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the users excluded from the employee extract, by company and reason."""
    return origin.build_employee_funnel(Tables(spark, data_dir))


def migration_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select users at in-use sites listed in the ID lookup table, excluding users with conflicting ID mappings."""
    tables = Tables(spark, data_dir)
    sites_df = include_ids(
        origin.sites(tables),
        "origin_site_id",
        tables["id_lookup"].select("src_site_id"),
    )
    conflicting_ids_df = tables.lookup.conflicts(PERSON_ID_MAP).select("source")
    users_df = exclude_ids(
        include_ids(
            tables["app_user"], "org_unit_id", sites_df.select("origin_site_id")
        ),
        "id",
        conflicting_ids_df,
    )
    return users_df.select(
        col("id").alias("employee_id"),
        "org_unit_id",
        col("email_address").alias("email"),
    )


def people_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each destination person with their home site and its parents, including broken references."""
    return destination.get_people_with_hierarchy(Tables(spark, data_dir))
