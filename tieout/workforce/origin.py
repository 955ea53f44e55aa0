"""Extracts from the origin system. Results are left unsorted because audits shuffle them anyway."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, lower, trim, try_subtract, when

from tieout.functions.status import all_of, first_matching_label
from tieout.operators.scope import exclude_ids, include_ids
from tieout.workforce.scope import FULL_MIGRATION_SCOPE, Scope
from tieout.workforce.tables import Tables

# Origin system codes and names used to filter or remap values in the extracts.
CATCH_ALL_DEPARTMENTS = ("Default", "All Locations")
CATCH_ALL_NAME = "Campus-Wide"
MIGRATED_STATUSES = ("active", "inactive", "terminated")
EXTERNAL_WORKER_TYPES = ("agency", "contractor")
FLSA_MAPPING_TYPE = 19
RETIRED_REASON_MARKER = "do not use"


def departments(tables: Tables, scope: Scope = FULL_MIGRATION_SCOPE) -> DataFrame:
    """Return distinct department names per company, mapping catch-all departments to a single name."""
    dept_name = col("setting_name")
    normalized_name = when(
        dept_name.isin(*CATCH_ALL_DEPARTMENTS), CATCH_ALL_NAME
    ).otherwise(dept_name)
    departments_df = _get_company_settings(tables, "dept_aggregate", scope).select(
        "origin_group_id", normalized_name.alias("dept_name")
    )
    return departments_df.distinct().withColumns(
        {
            "record_count": col("dept_name").isNotNull().cast("long"),
            "dept_type": lit("unit"),
            "unique_key": lit("origin_group_id,dept_name"),
        }
    )


def employees(tables: Tables, scope: Scope = FULL_MIGRATION_SCOPE) -> DataFrame:
    """Return the in-scope users who are eligible for migration."""
    users_df = tables["app_user"].filter(is_eligible_for_migration(scope))
    users_df = exclude_ids(
        include_ids(users_df, "org_unit_id", scope.origin_units),
        "id",
        scope.excluded_users,
    )
    return users_df.join(get_unit_companies(tables), "org_unit_id", "left_semi").select(
        "org_unit_id",
        col("email_address").alias("email"),
        concat("first_name", lit(" "), "last_name").alias("full_name"),
        col("id").alias("employee_id"),
        lit(1).cast("long").alias("record_count"),
        lit("employee").alias("entity_type"),
    )


def is_eligible_for_migration(scope: Scope = FULL_MIGRATION_SCOPE) -> Column:
    """Return the migration eligibility predicate, based only on ``app_user`` columns."""
    return all_of(_employee_eligibility_rules(scope).values())


def build_employee_funnel(
    tables: Tables, scope: Scope = FULL_MIGRATION_SCOPE
) -> DataFrame:
    """Count users by company and first failed ``employees`` eligibility rule (``in_scope`` if all pass)."""
    failure_conditions = {
        name: ~rule.eqNullSafe(True)
        for name, rule in _employee_eligibility_rules(scope).items()
    }
    user_reason = first_matching_label(failure_conditions, "in_scope").alias(
        "own_reason"
    )
    unit_counts_df = tables["app_user"].groupBy("org_unit_id", user_reason).count()
    joined_df = unit_counts_df.join(
        get_unit_companies(tables).withColumn("has_unit", lit(True)),
        "org_unit_id",
        "left",
    )
    reason = when(col("has_unit"), col("own_reason")).otherwise("no_unit")
    return joined_df.groupBy("origin_group_id", reason.alias("reason")).agg(
        F.sum("count").alias("users")
    )


def sites(tables: Tables, scope: Scope = FULL_MIGRATION_SCOPE) -> DataFrame:
    """Return units that are not disabled, demo or archived. A null in any of these flags excludes the unit."""
    is_active = ~(col("is_disabled") | col("is_demo") | col("is_archived"))
    return include_ids(
        tables["org_unit"].filter(is_active), "id", scope.origin_units
    ).select(
        col("group_id").alias("origin_group_id"),
        col("id").alias("origin_site_id"),
        col("unit_name").alias("name"),
        "short_code",
        "time_zone",
        "external_ref_id",
    )


def feature_flags(tables: Tables, scope: Scope = FULL_MIGRATION_SCOPE) -> DataFrame:
    """Return the enabled feature flag keys for each unit."""
    return _get_unit_settings(tables, "feature_flag_enabled", scope).select(
        col("org_unit_id").alias("origin_site_id"),
        col("feature_key").alias("feature_flag"),
    )


def feature_states(tables: Tables, scope: Scope = FULL_MIGRATION_SCOPE) -> DataFrame:
    """Return units with the audited feature enabled, replacing the key with a boolean to match the destination."""
    enabled_df = feature_flags(tables, scope).filter(
        col("feature_flag") == scope.feature_key
    )
    return enabled_df.withColumn("feature_flag", lit(True))


def flsa_codes(tables: Tables, scope: Scope = FULL_MIGRATION_SCOPE) -> DataFrame:
    """Return FLSA overtime codes per unit in the destination's numbering (null for ``unreadable_flsa_codes``)."""
    return _get_flsa_mappings(tables, scope).drop("internal_code")


def unreadable_flsa_codes(
    tables: Tables, scope: Scope = FULL_MIGRATION_SCOPE
) -> DataFrame:
    """Return FLSA mappings whose internal code is non-null but cannot be parsed as a 32-bit integer."""
    is_unparseable = col("internal_code").isNotNull() & col("flsa_value").isNull()
    return _get_flsa_mappings(tables, scope).filter(is_unparseable).drop("flsa_value")


def time_off_reasons(tables: Tables, scope: Scope = FULL_MIGRATION_SCOPE) -> DataFrame:
    """Return distinct time-off reasons per company, excluding names that contain ``RETIRED_REASON_MARKER``."""
    reasons_df = include_ids(
        _get_company_settings(tables, "time_off_reason", scope),
        "org_unit_id",
        scope.origin_units,
    )
    return (
        reasons_df.filter(~lower("setting_name").contains(RETIRED_REASON_MARKER))
        .select(trim("setting_name").alias("reason_value"), "origin_group_id")
        .distinct()
        .withColumn("is_active", lit(True))
    )


def get_unit_companies(tables: Tables) -> DataFrame:
    """Return the unit-to-company mapping as ``org_unit_id, origin_group_id``."""
    return tables["org_unit"].select(
        col("id").alias("org_unit_id"), col("group_id").alias("origin_group_id")
    )


def _employee_eligibility_rules(scope: Scope) -> dict[str, Column]:
    """Return the predicates a user must satisfy to be migrated, keyed by failure reason."""
    status = col("employment_status")
    return {
        "no_role": col("role_id").isNotNull(),
        "no_pay_code": col("pay_code_id").isNotNull(),
        "status": status.isin(*MIGRATED_STATUSES),
        "worker_type": ~col("employment_type").isin(*EXTERNAL_WORKER_TYPES),
        "left_early": (status != "terminated")
        | (col("end_date") > scope.terminated_after),
        "borrowed": col("home_org_unit_id").isNull(),
        "created_late": col("created_date") <= scope.created_by,
    }


def _get_settings(tables: Tables, source_table: str) -> DataFrame:
    return tables["unit_setting"].filter(col("source_table") == source_table)


def _get_unit_settings(tables: Tables, source_table: str, scope: Scope) -> DataFrame:
    return include_ids(
        _get_settings(tables, source_table), "org_unit_id", scope.origin_units
    )


def _get_company_settings(tables: Tables, source_table: str, scope: Scope) -> DataFrame:
    unit_companies_df = include_ids(
        get_unit_companies(tables), "origin_group_id", scope.origin_companies
    )
    return _get_settings(tables, source_table).join(unit_companies_df, "org_unit_id")


def _get_flsa_mappings(tables: Tables, scope: Scope) -> DataFrame:
    internal_code = col("internal_code")
    destination_code = try_subtract(trim(internal_code).try_cast("int"), lit(1))
    mappings_df = _get_unit_settings(tables, "integration_mapping", scope)
    return mappings_df.filter(col("mapping_type_id") == FLSA_MAPPING_TYPE).select(
        col("group_id").alias("origin_group_id"),
        col("org_unit_id").alias("origin_site_id"),
        col("vendor_code").alias("flsa_code"),
        when(internal_code.rlike(r"\A *[+-]?[0-9]+ *\z"), destination_code).alias(
            "flsa_value"
        ),
        internal_code,
    )
