"""Feature engineering on user and person records for the record linkage and risk models."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    datediff,
    length,
    levenshtein,
    lit,
    lower,
    octet_length,
    sort_array,
    substring_index,
)

from tieout.functions.rules import fold_case, strip_prefix
from tieout.functions.text import normalize_text, null_if_empty, strip
from tieout.workforce.origin import is_eligible_for_migration
from tieout.workforce.tables import Tables
from tieout.workforce.users import USER_ID_COL, find_duplicate_users, users

# The first blocking key matches uncorrupted rows. Each field is omitted from several other keys, so at least
# one key still matches when any two fields are corrupted.
MATCH_KEYS = (
    ("email", "names", "organisation", "started", "pay"),
    ("email",),
    ("mailbox", "started"),
    ("mailbox", "organisation"),
    ("names", "started"),
    ("names", "pay"),
    ("names", "organisation"),
    ("first", "started", "pay"),
    ("last", "started", "pay"),
    ("organisation", "started", "pay"),
)

MAX_TYPO_DISTANCE = 2
LONG_NAME_LENGTH = 14


def normalize_user_records(tables: Tables) -> DataFrame:
    """Return each user's ``id`` and record linkage fields, with case and whitespace normalized."""
    return _records(
        tables["app_user"], "email_address", "created_date", fold_case("org_name")
    )


def normalize_person_records(tables: Tables) -> DataFrame:
    """Normalize every person row to the same schema as ``normalize_user_records``."""
    return _records(
        tables["person"], "email", "hire_date", strip_prefix("organisation_name")
    )


def agreements(user: Column, person: Column) -> list[Column]:
    """Return exact and fuzzy field comparisons between a user record and a person record."""
    exact_match_fields = (
        "email",
        "mailbox",
        "first",
        "last",
        "names",
        "organisation",
        "started",
        "hours",
        "skills",
    )
    return [
        *[user[name] == person[name] for name in exact_match_fields],
        *[
            levenshtein(user[name], person[name], MAX_TYPO_DISTANCE) >= 0
            for name in ("mailbox", "first", "last")
        ],
        user["last"].startswith(person["last"]),
        F.abs(datediff(user["started"], person["started"])) <= 1,
        F.abs(user["pay"] - person["pay"]) <= lit(Decimal("0.01")),
    ]


def build_user_risk_features(
    tables: Tables, *passthrough_cols: str
) -> tuple[DataFrame, list[str]]:
    """Return ``users`` with a boolean column for each load risk factor, along with the feature names."""
    features = _value_risk_features()
    users_df = users(
        tables,
        *passthrough_cols,
        *[condition.alias(name) for name, condition in features.items()],
    )
    duplicates_df = find_duplicate_users(tables).select(
        USER_ID_COL, lit(True).alias("entered_twice")
    )
    return users_df.join(duplicates_df, USER_ID_COL, "left"), [
        *features,
        "entered_twice",
    ]


def _value_risk_features() -> dict[str, Column]:
    """Return predicates for values that a load is likely to skip, trim, case-convert, truncate or corrupt."""
    email = col("email")
    first_name = col("first_name")
    last_name = col("last_name")
    full_name = concat_ws("", first_name, last_name)
    return {
        "out_of_scope": ~is_eligible_for_migration(),
        "unknown_scope": is_eligible_for_migration().isNull(),
        "no_email": email.isNull(),
        "no_name": first_name.isNull() | last_name.isNull(),
        "capitals_in_email": email != lower(email),
        "padded_name": (first_name != strip(first_name))
        | (last_name != strip(last_name)),
        "long_last_name": length(last_name) > LONG_NAME_LENGTH,
        "non_ascii_name": octet_length(full_name) > length(full_name),
        "separator_in_name": full_name.rlike(r"[|\\]"),
    }


def _records(
    df: DataFrame, email_col: str, start_date_col: str, organisation: Column
) -> DataFrame:
    normalized_df = df.select(
        "id",
        normalize_text(email_col).alias("email"),
        normalize_text("first_name").alias("first"),
        normalize_text("last_name").alias("last"),
        organisation.alias("organisation"),
        col(start_date_col).alias("started"),
        col("pay_rate").cast("decimal(14,2)").alias("pay"),
        col("weekly_hours").alias("hours"),
        sort_array("skills").alias("skills"),
    )
    # Sort alphabetically so that swapped first and last names still match.
    sorted_names = concat_ws(" ", sort_array(array("first", "last")))
    return normalized_df.withColumns(
        {
            "mailbox": null_if_empty(substring_index("email", "@", 1)),
            "names": null_if_empty(sorted_names),
        }
    )
