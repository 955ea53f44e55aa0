"""Streaming audits of the destination change feed (``sides.actual``), described in ``operators.changes``."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    hour,
    lit,
    timestamp_add,
)
from pyspark.sql.types import StructType

from tieout.functions.status import STATUS_COLUMN, first_matching_label
from tieout.operators.changes import (
    latest_change,
    state_after_change,
    classify_state,
    get_expected_states,
)
from tieout.operators.compare import Sides
from tieout.operators.joins import join_null_safe, flag_membership
from tieout.operators.repair import deduplicate_origin_by_key
from tieout.storage.growing import GrowingTable, KeyedTable
from tieout.storage.tables import BatchTable
from tieout.streaming.job import StreamingJob

DRIFT_COUNTS = ("agreeing", "drifting", "deletes", "late_changes")


def deduplicate_changes(
    changes_df: DataFrame, state_ttl: timedelta | None = None
) -> DataFrame:
    """Deduplicate a change stream by ``change_id``.

    State is retained indefinitely unless ``state_ttl`` is set. The TTL is measured from when a change is
    first read, so late changes are never dropped, but a duplicate that arrives after expiry is emitted again.
    """
    if state_ttl is None:
        return changes_df.dropDuplicates(["change_id"])
    return (
        changes_df.withColumn("_read_at", current_timestamp())
        .withWatermark("_read_at", f"{state_ttl.total_seconds():.0f} seconds")
        .dropDuplicatesWithinWatermark(["change_id"])
        .drop("_read_at")
    )


class LiveStatus(StreamingJob):
    """Maintains the status of each key in the change feed by comparing it with the deduplicated origin."""

    output_mode = "update"

    def __init__(
        self, sides: Sides, row_id: str, folder: str, state_ttl: timedelta | None = None
    ):
        self._keys = list(sides.keys)
        changes_df = deduplicate_changes(sides.actual, state_ttl)
        latest_changes_df = changes_df.groupBy(self._keys).agg(
            latest_change(sides, changes_df).alias("last"), count("*").alias("changes")
        )
        super().__init__(latest_changes_df, folder)
        expected_df = get_expected_states(
            replace(sides, expected=deduplicate_origin_by_key(sides, row_id)), row_id
        )
        self._owners = self.standing_table("owners", expected_df, self._keys)
        schema = StructType(
            [expected_df.schema[name] for name in (*self._keys, row_id)]
        )
        schema.add("last_change_id", "long").add("changes", "long").add(
            STATUS_COLUMN, "string"
        )
        self.statuses = KeyedTable(self.spark, f"{folder}/statuses", schema, self._keys)

    def process(self, batch_id: int, batch_df: DataFrame) -> None:
        joined_df = join_null_safe(
            batch_df,
            self._owners.rows_of(batch_df).dropna(subset=self._keys),
            self._keys,
        )
        status = classify_state(col("wanted"), col("last.state"))
        self.statuses.upsert(
            batch_id,
            joined_df.withColumns(
                {"last_change_id": col("last.change_id"), STATUS_COLUMN: status}
            ),
        )

    def result(self) -> DataFrame:
        return self.statuses.read()


class HourlyDrift(StreamingJob):
    """Computes hourly counts of changes that match the origin and changes that drift from it.

    Changes whose ``received_at`` is more than ``allowed_lateness`` after ``changed_at`` go to the ``late`` table.
    """

    def __init__(
        self,
        sides: Sides,
        folder: str,
        allowed_lateness: timedelta = timedelta(hours=24),
        state_ttl: timedelta | None = None,
    ):
        super().__init__(deduplicate_changes(sides.actual, state_ttl), folder)
        self._sides = sides
        self._patience = allowed_lateness
        expected_df = sides.expected.select(
            *sides.keys, sides.content(sides.expected).alias("state")
        )
        self._wanted = self.standing_table("origin", expected_df.dropna(), sides.keys)
        self.late = BatchTable(
            self.spark, f"{folder}/late_changes", self.arrivals.schema
        )
        schema = ", ".join(
            ["hour_start timestamp_ntz", *(f"{name} long" for name in DRIFT_COUNTS)]
        )
        self.hourly = GrowingTable(
            self.spark,
            f"{folder}/hourly_counts",
            schema,
            ["hour_start"],
            condense=_sum_by_hour,
        )

    def process(self, batch_id: int, batch_df: DataFrame) -> None:
        is_late = col("received_at") > col("changed_at") + lit(self._patience)
        self.late.append(batch_id, batch_df.filter(is_late))

        expected_df = self._wanted.rows_of(batch_df)
        flagged_df = flag_membership(
            batch_df.withColumn("state", state_after_change(self._sides, batch_df)),
            expected_df,
            "agrees",
        )
        category = first_matching_label(
            {
                "late_changes": is_late,
                "deletes": col("is_delete"),
                "agreeing": col("agrees"),
            },
            "drifting",
        )
        # Avoid date_trunc, which converts through the session time zone and is affected by DST transitions.
        midnight = col("changed_at").cast("date").cast("timestamp_ntz")
        by_hour = flagged_df.groupBy(
            timestamp_add("HOUR", hour("changed_at"), midnight).alias("hour_start")
        )
        self.hourly.append(
            batch_id,
            by_hour.agg(
                *[count_if(category == name).alias(name) for name in DRIFT_COUNTS]
            ),
        )

    def result(self) -> DataFrame:
        return _sum_by_hour(self.hourly.read())


def _sum_by_hour(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour_start").agg(
        *[F.sum(name).alias(name) for name in DRIFT_COUNTS]
    )
