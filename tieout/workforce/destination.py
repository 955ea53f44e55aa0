"""Extracts from the destination system. Results are unsorted because an audit reshuffles them anyway."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, inline, lit

from tieout.functions.text import null_to_empty
from tieout.operators.joins import join_null_safe, anti_join
from tieout.operators.salting import salted_join
from tieout.operators.scope import include_ids
from tieout.workforce.scope import FULL_MIGRATION_SCOPE, Scope
from tieout.workforce.tables import Tables


def departments(tables: Tables, scope: Scope = FULL_MIGRATION_SCOPE) -> DataFrame:
    """Return the distinct names of the departments with an active link to each company."""
    links_df = _get_company_links(tables, scope).filter(
        col("deactivation_date").isNull()
    )
    return (
        links_df.join(
            _get_groups(tables, "Department"), col("related_group_id") == col("id")
        )
        .select(
            col("group_id").alias("dest_org_id"), col("group_name").alias("dept_name")
        )
        .distinct()
        .withColumns(
            {
                "dept_type": lit("unit"),
                "record_count": col("dept_name").isNotNull().cast("long"),
            }
        )
    )


def employees(tables: Tables, scope: Scope = FULL_MIGRATION_SCOPE) -> DataFrame:
    """Return people by home site, deduplicated to one row per badge (``external_id``) rather than per assignment."""
    people_df = include_ids(tables["person"], "home_site_id", scope.destination_sites)
    deduplicated_df = people_df.select(
        "home_site_id", "email", "external_id", "first_name", "last_name", "id"
    ).distinct()
    return deduplicated_df.select(
        col("home_site_id").alias("dest_site_id"),
        "email",
        concat(null_to_empty("first_name"), lit(" "), null_to_empty("last_name")).alias(
            "full_name"
        ),
        col("id").alias("person_id"),
        lit(1).cast("long").alias("record_count"),
    )


def sites(tables: Tables, scope: Scope = FULL_MIGRATION_SCOPE) -> DataFrame:
    """Return one row per company-site link and building with an address, including deactivated links."""
    companies_df = _get_groups(tables, "Company").select(col("id").alias("group_id"))
    links_df = _get_company_links(tables, scope).join(
        companies_df, "group_id", "left_semi"
    )
    buildings_df = (
        links_df.join(_get_groups(tables, "Site"), col("related_group_id") == col("id"))
        .select("id", "group_name", inline("locations"))
        .filter((col("location_type") == "Building") & col("address").isNotNull())
    )
    return buildings_df.select(
        col("id").alias("dest_site_id"),
        col("group_name").alias("site_name"),
        col("location_name").alias("name"),
        "abbreviation",
        col("time_zone").alias("timezone"),
        "address.street",
        "address.city",
        col("address.state_code").alias("state"),
        "address.zip",
        col("address.phone_number").alias("phonenumber"),
    )


def feature_flags(tables: Tables, scope: Scope = FULL_MIGRATION_SCOPE) -> DataFrame:
    """Return the state of the audited feature flag at each site."""
    flags_df = include_ids(
        _get_settings(tables, "FeatureFlagEnabled"), "group_id", scope.destination_sites
    )
    return flags_df.filter(col("feature_id") == scope.feature_id).select(
        col("group_id").alias("dest_site_id"), col("is_enabled").alias("feature_flag")
    )


def flsa_codes(tables: Tables, scope: Scope = FULL_MIGRATION_SCOPE) -> DataFrame:
    """Return each site's FLSA overtime classification codes."""
    codes_df = include_ids(
        _get_settings(tables, "FlsaCodeMap"), "group_id", scope.destination_sites
    )
    return codes_df.select(
        "id", col("group_id").alias("dest_site_id"), "flsa_code", "flsa_value"
    )


def time_off_reasons(tables: Tables, scope: Scope = FULL_MIGRATION_SCOPE) -> DataFrame:
    """Return each company's time-off reasons with their active flag."""
    reasons_df = include_ids(
        _get_settings(tables, "TimeOffReason"), "group_id", scope.destination_companies
    )
    return reasons_df.select(
        col("group_id").alias("dest_org_id"), "reason_value", "is_active"
    )


def get_active_links(tables: Tables) -> DataFrame:
    """Return the distinct ``parent_id, child_id`` pairs of active links between groups."""
    links_df = tables["org_group_map"].filter(col("deactivation_date").isNull())
    return (
        links_df.select("group_id", "related_group_id")
        .toDF("parent_id", "child_id")
        .dropna()
        .distinct()
    )


def get_people_with_hierarchy(tables: Tables) -> DataFrame:
    """Join every person to their home site and each of its parents. Unresolved links produce nulls."""
    groups_df = tables["org_group"].select("id", "group_name", "group_type")
    links_df = get_active_links(tables).withColumnRenamed("child_id", "home_site_id")
    parents_df = join_null_safe(
        links_df,
        groups_df.toDF("parent_id", "parent_name", "parent_type"),
        ["parent_id"],
    )
    # Build the site hierarchy first so the person table, which is skewed by site, is joined only once.
    site_names_df = groups_df.drop("group_type").toDF("home_site_id", "site_name")
    parentless_df = anti_join(site_names_df, links_df.select("home_site_id"))
    hierarchy_df = join_null_safe(
        parents_df, site_names_df, ["home_site_id"]
    ).unionByName(parentless_df, allowMissingColumns=True)
    people_df = (
        tables["person"].select(col("id").alias("person_id"), "home_site_id").distinct()
    )
    return salted_join(people_df, hierarchy_df, ["home_site_id"], "left").select(
        "person_id",
        "home_site_id",
        "site_name",
        "parent_id",
        "parent_name",
        "parent_type",
    )


def _get_groups(tables: Tables, group_type: str) -> DataFrame:
    return tables["org_group"].filter(col("group_type") == group_type)


def _get_company_links(tables: Tables, scope: Scope) -> DataFrame:
    typed_links_df = tables["org_group_map"].filter(
        col("relationship_type_id").isNotNull()
    )
    return include_ids(typed_links_df, "group_id", scope.destination_companies)


def _get_settings(tables: Tables, source_table: str) -> DataFrame:
    return tables["group_setting"].filter(col("source_table") == source_table)
