"""Root cause analysis of missing users and extra people, and fuzzy matching between the two."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, concat, count, lit, upper

from tieout.functions.status import first_matching_label
from tieout.functions.text import normalize_text
from tieout.operators.counting import find_extra_rows, find_missing_rows
from tieout.operators.joins import join_null_safe, flag_membership, semi_join
from tieout.operators.similarity import closest_by_name
from tieout.storage.scratch import materialise
from tieout.workforce.tables import PERSON_ID_MAP, SITE_ID_MAP, Tables
from tieout.workforce.users import (
    PERSON_ID_COL,
    SITE_ID_COL,
    USER_ID_COL,
    build_identity_comparison,
    persons,
    get_persons_with_site,
    user_audit,
    users,
)

MAX_NAME_DISTANCE = 2


def classify_missing_users(tables: Tables) -> DataFrame:
    """Return each missing user's ``person_key`` and ``cause``: a lookup error, unloaded record or unmigrated site."""
    missing_df = find_missing_rows(
        build_identity_comparison(users(tables, "org_unit_id"), persons(tables))
    )
    person_ids_df = tables["person"].select("id")
    valid_entries_df = semi_join(
        tables.lookup.entries(PERSON_ID_MAP), person_ids_df.toDF("result")
    )
    mapped_sites_df = tables.lookup.entries(SITE_ID_MAP).select(
        col("source").alias("org_unit_id")
    )
    units_df = flag_membership(
        tables["org_unit"].select(col("id").alias("org_unit_id")),
        mapped_sites_df,
        "has_site_key",
    )

    missing_df = join_null_safe(missing_df, units_df, ["org_unit_id"]).withColumn(
        "upper_key", upper(PERSON_ID_COL)
    )
    missing_df = flag_membership(
        missing_df,
        person_ids_df.select(upper("id").alias("upper_key")),
        "in_other_case",
    )
    missing_df = flag_membership(
        missing_df,
        valid_entries_df.select(col("source").alias(USER_ID_COL)),
        "has_good_entry",
    )
    cause_conditions = {
        "key_case": col("in_other_case"),
        "wrong_entry": col("has_good_entry"),
        "not_loaded": col(PERSON_ID_COL).isNotNull(),
        "no_unit": col("has_site_key").isNull(),
        "site_not_migrated": ~col("has_site_key"),
    }
    cause = first_matching_label(cause_conditions, "not_in_lookup")
    return missing_df.select(
        USER_ID_COL, col(PERSON_ID_COL).alias("person_key"), cause.alias("cause")
    )


def classify_extra_people(tables: Tables) -> DataFrame:
    """Return each unmatched person ID's ``dest_rows`` and ``cause``: a lookup error, re-keyed user or new person."""
    audit = user_audit(tables)
    normalized_email = normalize_text("email").alias("address")
    unique_emails_df = (
        find_missing_rows(audit)
        .groupBy(normalized_email)
        .count()
        .filter(col("count") == 1)
    )
    lookup_ids_df = tables.lookup.entries(PERSON_ID_MAP).select(
        upper("result").alias("upper_id")
    )
    extra_df = (
        flag_membership(
            find_extra_rows(audit).select(PERSON_ID_COL, normalized_email),
            unique_emails_df.select("address"),
            "same_email",
        )
        .groupBy(PERSON_ID_COL)
        .agg(count("*").alias("dest_rows"), bool_or("same_email").alias("same_email"))
    )
    extra_df = flag_membership(
        extra_df.withColumn("upper_id", upper(PERSON_ID_COL)),
        lookup_ids_df,
        "in_lookup",
    )
    cause = first_matching_label(
        {name: col(name) for name in ("in_lookup", "same_email")}, "unexplained"
    )
    return extra_df.select(PERSON_ID_COL, "dest_rows", cause.alias("cause"))


def find_likely_rekeyed_users(tables: Tables) -> DataFrame:
    """Match missing users to the extra person at their site with the closest name, within ``MAX_NAME_DISTANCE``."""
    audit = build_identity_comparison(
        users(tables, "org_unit_id"), get_persons_with_site(tables)
    )
    missing_df = tables.lookup.translate(
        find_missing_rows(audit), "org_unit_id", SITE_ID_MAP, into=SITE_ID_COL
    )
    match_cols = [
        col(SITE_ID_COL).alias("block"),
        concat(
            normalize_text("first_name"), lit(" "), normalize_text("last_name")
        ).alias("name"),
    ]
    missing_names_df = materialise(
        missing_df.select(USER_ID_COL, *match_cols).dropna(), "missing"
    )
    candidates_df = materialise(
        find_extra_rows(audit)
        .select(col(PERSON_ID_COL).alias("id"), *match_cols)
        .dropna(),
        "extra",
    )
    best_matches_df = closest_by_name(
        missing_names_df, candidates_df, MAX_NAME_DISTANCE
    )
    return best_matches_df.select(
        USER_ID_COL, col("id").alias(PERSON_ID_COL), "distance", "candidates"
    )
