"""Persisted tables updated incrementally from a change feed. Cost scales with the changes, not the full history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tieout.functions.status import MATCH, STATUS_COLUMN, first_matching_label
from tieout.operators.changes import (
    CHANGE_ORDER,
    latest_change,
    get_loaded_states,
    classify_state,
    get_expected_states,
)
from tieout.operators.compare import Sides
from tieout.operators.joins import join_null_safe, anti_join
from tieout.operators.salting import salted_join
from tieout.storage.growing import KeyedTable

# The initial load is batch 0, so change batches must be numbered from 1.
INITIAL_LOAD_BATCH = 0


class Replica:
    """A persisted copy of a destination table. Opens the existing replica if there is one at the path.

    Deletes are kept as tombstones, so an older, late-arriving change cannot restore a deleted key.
    """

    def __init__(self, path: str, snapshot_df: DataFrame, keys: Sequence[str]):
        self._columns = snapshot_df.columns
        initial_df = _with_null_change_columns(snapshot_df).withColumn(
            "is_delete", lit(False)
        )
        self.table = KeyedTable(
            snapshot_df.sparkSession, path, initial_df.schema, keys, CHANGE_ORDER
        )
        self.table.upsert(INITIAL_LOAD_BATCH, initial_df)

    def merge(self, batch_id: int, changes_df: DataFrame) -> None:
        """Apply inserts, updates and deletes. Idempotent: changes already merged in any batch have no effect."""
        self.table.upsert(batch_id, changes_df)

    def read(self) -> DataFrame:
        """Return the current rows with their ``last_change_id``, which is null if unchanged since the initial load."""
        active_df = self.table.read().filter(~col("is_delete"))
        return active_df.select(
            *self._columns, col("change_id").alias("last_change_id")
        )


class StoredAudit:
    """The persisted status of every origin row and destination-only key. Reopens existing data like ``Replica``.

    Rows store a fingerprint of their expected values, so updates need only the changes and query neither system.
    """

    def __init__(self, path: str, sides: Sides, row_id: str):
        self._sides = sides
        self._labels = [row_id, *sides.keys]
        origin_df = get_expected_states(sides, row_id)
        schema = (
            _with_null_change_columns(origin_df)
            .withColumn(STATUS_COLUMN, lit(MATCH))
            .schema
        )
        self.table = KeyedTable(
            origin_df.sparkSession, path, schema, self._labels, CHANGE_ORDER
        )
        if not self.table.has(INITIAL_LOAD_BATCH):
            joined_df = salted_join(
                origin_df, get_loaded_states(sides), sides.keys, "full"
            )
            self.table.upsert(
                INITIAL_LOAD_BATCH, _with_status(_with_null_change_columns(joined_df))
            )

    def update(self, batch_id: int, changes_df: DataFrame) -> None:
        """Recompute the status of only the keys that appear in ``changes_df``."""
        keys = list(self._sides.keys)
        latest_df = (
            changes_df.groupBy(keys)
            .agg(latest_change(self._sides, changes_df).alias("last"))
            .select(*keys, "last.*")
        )
        origin_df = self.table.read_batch(INITIAL_LOAD_BATCH).filter(
            col("wanted").isNotNull()
        )
        matched_df = join_null_safe(
            origin_df.select(*self._labels, "wanted"), latest_df, keys, "inner"
        )
        unmatched_df = anti_join(latest_df, matched_df.select(keys))
        self.table.upsert(
            batch_id,
            _with_status(
                matched_df.unionByName(unmatched_df, allowMissingColumns=True)
            ),
        )

    def progress(self) -> DataFrame:
        """Return the initial status (``status_before``), current status (``status_after``) and ``trend`` per row.

        A destination-only key has a null status before it is inserted or after it is deleted.
        """
        before = col("status_before")
        after = col("status_after")
        initial_df = self.table.read_batch(INITIAL_LOAD_BATCH).select(
            *self._labels, col(STATUS_COLUMN).alias("status_before")
        )
        joined_df = join_null_safe(
            self.table.read().withColumnRenamed(STATUS_COLUMN, "status_after"),
            initial_df,
            self._labels,
        )
        trend = first_matching_label(
            {
                "unchanged": before.eqNullSafe(after),
                "fixed": after.isNull() | (after == MATCH),
                "broken": before.isNull() | (before == MATCH),
            },
            "changed",
        )
        has_status = before.isNotNull() | after.isNotNull()
        return joined_df.filter(has_status).select(
            *self._labels, before, after, trend.alias("trend")
        )


def _with_null_change_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "changed_at": lit(None).cast("timestamp_ntz"),
            "change_id": lit(None).cast("long"),
        }
    )


def _with_status(df: DataFrame) -> DataFrame:
    return df.withColumn(STATUS_COLUMN, classify_state(col("wanted"), col("state")))
