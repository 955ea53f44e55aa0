"""Machine learning jobs. Supervised models train on 80% of users and score the held-out 20%."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tieout.learning import families, risk
from tieout.learning.linkage import link_records
from tieout.operators.counting import flag_matched_rows
from tieout.operators.differences import find_mismatched_cells
from tieout.workforce import features
from tieout.workforce.tables import PERSON_ID_MAP, Tables
from tieout.workforce.users import (
    PERSON_ID_COL,
    USER_ID_COL,
    build_identity_comparison,
    persons,
    user_audit,
)

HOLDOUT_MODULUS = 5


def rebuilt_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link held-out users to destination people without using their lookup entries."""
    tables = Tables(spark, data_dir)
    training_links_df = tables.lookup.translation(PERSON_ID_MAP).filter(
        ~_is_held_out("source")
    )
    origin_df = features.normalize_user_records(tables)
    destination_df = features.normalize_person_records(tables)
    links_df = link_records(
        origin_df,
        destination_df,
        training_links_df,
        features.MATCH_KEYS,
        features.agreements,
    )
    return links_df.toDF(USER_ID_COL, PERSON_ID_COL, "score").filter(
        _is_held_out(USER_ID_COL)
    )


def failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out user's migration failure ``risk``, alongside the actual ``failed`` label."""
    tables = Tables(spark, data_dir)
    users_df, feature_cols = features.build_user_risk_features(tables, "org_unit_id")
    audited_df = flag_matched_rows(
        build_identity_comparison(users_df, persons(tables)), "intact"
    )
    labeled_df = audited_df.select(
        USER_ID_COL, "org_unit_id", *feature_cols, (~col("intact")).alias("failed")
    )
    training_label = when(~_is_held_out(USER_ID_COL), col("failed"))
    return risk.predict_failure_risk(
        labeled_df, "org_unit_id", training_label, feature_cols
    ).select(USER_ID_COL, "risk", "failed")


def defect_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the user audit's mismatched cells into defect families."""
    return families.defect_families(
        find_mismatched_cells(user_audit(Tables(spark, data_dir)))
    )


def _is_held_out(user_id_col: str) -> Column:
    return col(user_id_col) % HOLDOUT_MODULUS == 0
