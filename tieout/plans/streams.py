"""Streaming audit jobs, backfilled from the batch tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tieout.operators.lookup import Lookup
from tieout.storage.scratch import new_scratch_path
from tieout.streaming.edits import HourlyDrift, LiveStatus
from tieout.streaming.loads import LoadDeadlineMonitor, LoadAudit
from tieout.streaming.lookups import LiveTranslation
from tieout.streaming.replay import Replay, backfill
from tieout.workforce.tables import PERSON_ID_MAP, SITE_ID_MAP, Tables
from tieout.workforce.users import (
    PERSON_ID_COL,
    USER_ID_COL,
    build_identity_comparison,
    persons,
    users,
)


def load_statuses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Audit users as person records are loaded, marking users still unmatched at the end as missing."""
    tables = Tables(spark, data_dir)
    output_dir = output or new_scratch_path(spark, "load-audit")
    load_replay = Replay(
        persons(tables, "loaded_at"), "loaded_at", f"{output_dir}/feed"
    )
    return backfill(
        LoadAudit(
            build_identity_comparison(users(tables), load_replay.stream),
            USER_ID_COL,
            output_dir,
        ),
        load_replay,
    )


def load_deadlines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check whether each user was loaded into the destination within a day of extraction."""
    tables = Tables(spark, data_dir)
    output_dir = output or new_scratch_path(spark, "deadlines")
    extracted_df = tables["app_user"].select(col("id").alias("row_id"), "extracted_at")
    loaded_df = tables["person"].select(col("id").alias("key"), "loaded_at")
    extract_replay = Replay(extracted_df, "extracted_at", f"{output_dir}/feed/extracts")
    load_replay = Replay(loaded_df, "loaded_at", f"{output_dir}/feed/loads")
    id_map_df = tables.lookup.translation(PERSON_ID_MAP).toDF("row_id", "key")
    statuses_df = backfill(
        LoadDeadlineMonitor(
            extract_replay.stream, load_replay.stream, id_map_df, output_dir
        ),
        extract_replay,
        load_replay,
    )
    return statuses_df.withColumnsRenamed({"row_id": USER_ID_COL, "key": PERSON_ID_COL})


def current_statuses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the current audit status of every person in the change feed."""
    tables = Tables(spark, data_dir)
    output_dir = output or new_scratch_path(spark, "live-status")
    change_replay = Replay(tables["person_change"], "received_at", f"{output_dir}/feed")
    return backfill(
        LiveStatus(
            build_identity_comparison(users(tables), change_replay.stream),
            USER_ID_COL,
            output_dir,
        ),
        change_replay,
    )


def hourly_drift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count change events per hour: matches with the origin, mismatches, deletes and dropped late events."""
    tables = Tables(spark, data_dir)
    output_dir = output or new_scratch_path(spark, "drift")
    change_replay = Replay(tables["person_change"], "received_at", f"{output_dir}/feed")
    return backfill(
        HourlyDrift(
            build_identity_comparison(users(tables), change_replay.stream), output_dir
        ),
        change_replay,
    )


def site_translation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each site's destination ID under every deduplication strategy as new lookup entries arrive."""
    tables = Tables(spark, data_dir)
    output_dir = output or new_scratch_path(spark, "site-ids")
    lookup_replay = Replay(
        tables["id_lookup"].select("ord", "src_site_id", "dest_site_id"),
        "ord",
        f"{output_dir}/feed",
    )
    sites_df = backfill(
        LiveTranslation(Lookup(lookup_replay.stream, "ord"), SITE_ID_MAP, output_dir),
        lookup_replay,
    )
    return sites_df.withColumnRenamed("source", SITE_ID_MAP.lookup_column).drop(
        "results"
    )
