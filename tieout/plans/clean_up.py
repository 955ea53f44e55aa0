"""Jobs that track changes to the destination during post-load cleanup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import changes
from tieout.operators.compare import Sides
from tieout.operators.incremental import Replica, StoredAudit
from tieout.operators.ranking import latest_per_key
from tieout.operators.repair import dry_run_repair
from tieout.operators.timeline import split_into_arrival_batches
from tieout.storage.scratch import new_scratch_path
from tieout.workforce.tables import Tables
from tieout.workforce.users import (
    IDENTITY_COLS,
    PERSON_ID_COL,
    USER_ID_COL,
    build_identity_comparison,
    persons,
    users,
)

MERGE_BATCHES = 3


def current_people(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the change feed into a stored replica of the destination in batches and return the result."""
    tables = Tables(spark, data_dir)
    replica = Replica(
        output or new_scratch_path(spark, "people"),
        _get_latest_loaded_people(tables),
        [PERSON_ID_COL],
    )
    for batch_df in split_into_arrival_batches(
        tables["person_change"], "received_at", MERGE_BATCHES
    ):
        replica.merge(replica.table.next_batch(), batch_df)
    return replica.read()


def audit_progress(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update a stored audit for the changed keys and report fixes and regressions."""
    tables = Tables(spark, data_dir)
    audit = StoredAudit(
        output or new_scratch_path(spark, "statuses"),
        _build_initial_sides(tables),
        USER_ID_COL,
    )
    audit.update(audit.table.next_batch(), tables["person_change"])
    return audit.progress()


def discrepancy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each user's discrepancies opened and closed, to track their age and recurrence."""
    tables = Tables(spark, data_dir)
    return changes.compute_discrepancy_intervals(
        _build_initial_sides(tables), tables["person_change"], USER_ID_COL
    )


def daily_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the scorecard that a nightly audit would have produced on each day of the cleanup."""
    tables = Tables(spark, data_dir)
    return changes.compute_daily_scorecards(
        _build_initial_sides(tables), tables["person_change"]
    ).drop("outcome", "total")


def repairs(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Return the inserts and updates needed to repair the destination, verified by a dry run on a copy."""
    tables = Tables(spark, data_dir)
    sides = build_identity_comparison(
        users(tables), tables["person"].withColumnRenamed("id", PERSON_ID_COL)
    )
    return dry_run_repair(
        sides, USER_ID_COL, output or new_scratch_path(spark, "repair")
    )


def _get_latest_loaded_people(tables: Tables) -> DataFrame:
    """Deduplicate people by ID, keeping the most recently loaded record."""
    return latest_per_key(
        persons(tables, "loaded_at"), [PERSON_ID_COL], ["loaded_at", *IDENTITY_COLS]
    ).drop("loaded_at")


def _build_initial_sides(tables: Tables) -> Sides:
    return build_identity_comparison(users(tables), _get_latest_loaded_people(tables))
