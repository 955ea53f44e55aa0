"""Jobs that reconcile the migrated datasets and users on the available join keys."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tieout.functions.status import STATUS_COLUMN, status_sort_key
from tieout.functions.tolerances import equal_ignoring_order, within, within_days
from tieout.mapping.spec import ColumnRule, Mapping, Rule, Side
from tieout.operators.compare import (
    HASH_ACTUAL,
    HASH_EXPECTED,
    Sides,
    align_sides,
    compare,
    compare_with_tolerance,
    reconcile,
)
from tieout.operators.conform import AUDIT_PREFIX, conform
from tieout.operators.counting import (
    multiset_difference,
    count_by_key,
    unpivot_status_counts,
)
from tieout.operators.differences import find_discrepancies
from tieout.operators.scoring import scorecard, sum_counts
from tieout.operators.stacking import union_with_label
from tieout.session import concurrently
from tieout.sinks.reports import Reports
from tieout.sinks.snapshots import new_stamp
from tieout.storage.scratch import new_scratch_path
from tieout.workforce import datasets, signoff
from tieout.workforce.datasets import MigratedDataset, idmap_rule, strip_prefix_rule
from tieout.workforce.tables import PERSON_ID_MAP, Tables
from tieout.workforce.users import (
    IDENTITY_COLS,
    PERSON_ID_COL,
    USER_ID_COL,
    persons,
    user_audit,
    get_user_identities,
    users,
)

PROFILE_MAPPING = Mapping(
    idmap_rule("id", "id", PERSON_ID_MAP, is_key=True),
    ColumnRule("is_active", "active_flag", Rule.BOOL_TO_INT),
    strip_prefix_rule("org_name", "organisation_name"),
    ColumnRule("email_address", "email"),
)

# Targets older schemas in which the origin still had `remarks` and the destination still had `can_login`.
DRIFTED_MAPPING = Mapping(
    idmap_rule("id", "id", PERSON_ID_MAP, is_key=True),
    ColumnRule("is_active", "can_login", Rule.BOOL_TO_INT),
    ColumnRule("remarks", "notes"),
)

# The destination stores pay to the cent and hours in single precision, and may use another time zone for dates.
TERMS_TOLERANCES = {
    "pay": within(Decimal("0.005")),
    "hours": within(0.001),
    "date": within_days(1),
    "skills": equal_ignoring_order(),
}


def employees(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile employees, comparing site, email and name, and write the reports."""
    return _audit_dataset(
        Tables(spark, data_dir),
        datasets.EMPLOYEES,
        output,
        "employee_id",
        "org_unit_id",
    )


def departments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile each company's departments, ignoring load prefixes, and write the reports."""
    return _audit_dataset(
        Tables(spark, data_dir),
        datasets.DEPARTMENTS,
        output,
        "origin_group_id",
        "dept_name",
    )


def sites(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Reconcile sites, comparing name, short code and time zone, and write the reports."""
    return _audit_dataset(
        Tables(spark, data_dir), datasets.SITES, output, "origin_site_id", "name"
    )


def feature_flags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check that the audited feature is still enabled at each site that had it, and write the reports."""
    return _audit_dataset(
        Tables(spark, data_dir), datasets.FEATURE_FLAGS, output, "origin_site_id"
    )


def flsa_codes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile each site's overtime classes and their values, and write the reports."""
    return _audit_dataset(
        Tables(spark, data_dir), datasets.FLSA_CODES, output, "origin_site_id"
    )


def time_off_reasons(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check that each company's time-off reasons were migrated and are active, and write the reports."""
    return _audit_dataset(
        Tables(spark, data_dir), datasets.TIME_OFF_REASONS, output, "origin_group_id"
    )


def dataset_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scorecards for all six datasets from counts alone, without pairing rows or writing reports."""
    tables = Tables(spark, data_dir)
    scorecards = {
        dataset.name: scorecard(count_by_key(dataset.sides(tables)))
        for dataset in datasets.DATASETS
    }
    return union_with_label(scorecards, "dataset_name")


def company_signoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's go-live status across all six datasets, with any blocking datasets."""
    return signoff.compute_company_signoff(Tables(spark, data_dir))


def user_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user audit rows by status, in reporting order."""
    totals_df = sum_counts(count_by_key(user_audit(Tables(spark, data_dir))))
    return (
        unpivot_status_counts(totals_df, [])
        .withColumnRenamed("row_count", "count")
        .orderBy(status_sort_key())
    )


def discrepancies_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare user identity columns and notes, returning only the discrepancies that need cleanup."""
    tables = Tables(spark, data_dir)
    return find_discrepancies(
        Sides(
            users(tables, "notes"),
            persons(tables, "notes"),
            [PERSON_ID_COL],
            [*IDENTITY_COLS, "notes"],
        )
    )


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all users and people using every mapping rule type, with audit columns and row hashes."""
    return _reconcile_users(Tables(spark, data_dir), PROFILE_MAPPING)


def expected_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the profile mapping to origin users to produce the expected destination records."""
    tables = Tables(spark, data_dir)
    return conform(tables["app_user"], PROFILE_MAPPING, Side.ORIGIN, tables.lookup)


def actual_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform destination people to the profile mapping for comparison."""
    return conform(Tables(spark, data_dir)["person"], PROFILE_MAPPING, Side.DESTINATION)


def despite_absent_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile users despite schema drift, warning about the mapped column missing from each side."""
    return _select_findings(
        _reconcile_users(Tables(spark, data_dir), DRIFTED_MAPPING), "id", "remarks"
    )


def with_padded_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare emails by ID and badge (``external_id``), padding the origin's join key because it has no badges."""
    tables = Tables(spark, data_dir)
    expected_df = users(tables).select(col(PERSON_ID_COL).alias("id"), "email")
    return _select_findings(
        compare(align_sides(expected_df, tables["person"], keys=["id", "external_id"]))
    )


def by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute status counts per email address, for use when no ID lookup table exists."""
    tables = Tables(spark, data_dir)
    return count_by_key(
        align_sides(get_user_identities(tables), tables["person"], keys=["email"])
    )


def without_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identities whose row counts differ between systems, for use when no join key exists."""
    tables = Tables(spark, data_dir)
    return multiset_difference(
        get_user_identities(tables), tables["person"].select(*IDENTITY_COLS)
    )


def with_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pay, hours, start date and skills using per-column tolerances instead of string equality."""
    tables = Tables(spark, data_dir)
    employment_cols = [
        col("pay_rate").alias("pay"),
        col("weekly_hours").alias("hours"),
        "skills",
    ]
    expected_df = users(
        tables, *employment_cols, col("created_date").alias("date")
    ).drop(*IDENTITY_COLS)
    actual_df = persons(tables, *employment_cols, col("hire_date").alias("date")).drop(
        *IDENTITY_COLS
    )
    compared_df = compare_with_tolerance(
        Sides(expected_df, actual_df, [PERSON_ID_COL], list(TERMS_TOLERANCES)),
        TERMS_TOLERANCES,
    )
    return compared_df.select(
        USER_ID_COL,
        PERSON_ID_COL,
        *[f"{name}_ok" for name in TERMS_TOLERANCES],
        STATUS_COLUMN,
    )


def _reconcile_users(tables: Tables, mapping: Mapping) -> DataFrame:
    *side_dfs, _ = concurrently(
        tables.spark,
        lambda: tables["app_user"],
        lambda: tables["person"],
        lambda: tables.lookup.prepare(PERSON_ID_MAP),
    )
    return reconcile(*side_dfs, mapping, tables.lookup)


def _audit_dataset(
    tables: Tables, dataset: MigratedDataset, output: str | None, *origin_cols: str
) -> DataFrame:
    report_dir = f"{output or new_scratch_path(tables.spark, 'reports')}/{dataset.name}"
    reconciled_df, _ = Reports(tables.spark, report_dir, new_stamp()).write(
        dataset.sides(tables)
    )
    return _select_findings(reconciled_df, *origin_cols)


def _select_findings(reconciled_df: DataFrame, *origin_cols: str) -> DataFrame:
    """Drop the row hashes and all audit columns except those holding the raw values of ``origin_cols``."""
    audit_cols = {
        name for name in reconciled_df.columns if name.startswith(AUDIT_PREFIX)
    }
    return reconciled_df.drop(
        HASH_EXPECTED,
        HASH_ACTUAL,
        *(audit_cols - {AUDIT_PREFIX + name for name in origin_cols}),
    )
