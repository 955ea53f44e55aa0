"""User audit: reconcile all origin users against destination person records by translated ID."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tieout.functions.text import normalize_text
from tieout.mapping.spec import ColumnRule, Mapping
from tieout.operators.compare import Sides
from tieout.operators.integrity import find_duplicate_records
from tieout.workforce.datasets import idmap_rule
from tieout.workforce.tables import PERSON_ID_MAP, SITE_ID_MAP, Tables

USER_ID_COL = "user_id"
PERSON_ID_COL = "person_id"
SITE_ID_COL = "dest_site_id"
COMPANY_ID_COL = "dest_org_id"

# Columns whose values must be unchanged by the migration.
IDENTITY_COLS = ("email", "first_name", "last_name")

# The user audit expressed as a mapping between the raw tables, for reports with an audit trail.
USER_MAPPING = Mapping(
    idmap_rule("id", "id", PERSON_ID_MAP, is_key=True),
    ColumnRule("email_address", "email"),
    ColumnRule("first_name", "first_name"),
    ColumnRule("last_name", "last_name"),
)


def users(tables: Tables, *extra_cols: Column | str) -> DataFrame:
    """Return ``user_id, person_id`` and the identity columns for each user; ``person_id`` is null if unmapped."""
    # User IDs are unique, so a plain join is safe, and it reuses the shuffle from deduplicating the lookup.
    id_map_df = tables.lookup.translation(PERSON_ID_MAP).toDF(
        USER_ID_COL, PERSON_ID_COL
    )
    return (
        _rename_user_columns(tables)
        .join(id_map_df, USER_ID_COL, "left")
        .select(USER_ID_COL, PERSON_ID_COL, *IDENTITY_COLS, *extra_cols)
    )


def get_user_identities(tables: Tables) -> DataFrame:
    """Return the identity columns for each user, without IDs."""
    return _rename_user_columns(tables).select(*IDENTITY_COLS)


def persons(tables: Tables, *extra_cols: Column | str) -> DataFrame:
    """Return ``person_id`` and the identity columns for each destination person record."""
    return tables["person"].select(
        col("id").alias(PERSON_ID_COL), *IDENTITY_COLS, *extra_cols
    )


def get_users_with_site(tables: Tables) -> DataFrame:
    """Return ``users`` with their ``org_unit_id`` and the ``dest_site_id`` it maps to."""
    return tables.lookup.translate(
        users(tables, "org_unit_id"), "org_unit_id", SITE_ID_MAP, into=SITE_ID_COL
    )


def get_persons_with_site(tables: Tables, *extra_cols: Column | str) -> DataFrame:
    """Return ``persons`` with their home site as ``dest_site_id``."""
    return persons(tables, col("home_site_id").alias(SITE_ID_COL), *extra_cols)


def build_identity_comparison(expected_df: DataFrame, actual_df: DataFrame) -> Sides:
    """Build a comparison of email, first name and last name, using ``person_id`` as the join key."""
    return Sides(expected_df, actual_df, keys=[PERSON_ID_COL], values=IDENTITY_COLS)


def user_audit(tables: Tables) -> Sides:
    """Build the comparison of all origin users against all destination person records."""
    return build_identity_comparison(users(tables), persons(tables))


def find_duplicate_users(tables: Tables) -> DataFrame:
    """Return ``user_id, first_user_id, copies`` for users with duplicate identities, ignoring case and padding."""
    normalized_df = _rename_user_columns(tables).select(
        USER_ID_COL, *[normalize_text(name).alias(name) for name in IDENTITY_COLS]
    )
    return find_duplicate_records(normalized_df, USER_ID_COL).withColumnRenamed(
        "first_id", "first_user_id"
    )


def _rename_user_columns(tables: Tables) -> DataFrame:
    return tables["app_user"].withColumnsRenamed(
        {"id": USER_ID_COL, "email_address": "email"}
    )
