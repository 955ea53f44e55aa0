"""Streaming audits of rows as they are loaded into the destination."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, date_sub, lit, when
from pyspark.sql.types import StructType

from tieout.functions.status import MISSING, STATUS_COLUMN
from tieout.operators.changes import classify_state, get_expected_states
from tieout.operators.compare import Sides
from tieout.operators.joins import join_null_safe
from tieout.operators.salting import salted_join
from tieout.operators.timeline import with_nearest_value
from tieout.storage.growing import GrowingTable, KeyedTable
from tieout.storage.scratch import Store, workspace
from tieout.storage.tables import BatchTable
from tieout.streaming.job import StreamingJob

ON_TIME = "ON_TIME"
OVERDUE = "OVERDUE"
PENDING = "PENDING"


class LoadAudit(StreamingJob):
    """Assigns an audit status to each destination row as it is loaded. ``sides.actual`` is the input stream."""

    def __init__(self, sides: Sides, row_id: str, folder: str):
        self._keys = list(sides.keys)
        self._row_id = row_id
        output_cols = [*self._keys, *sides.riders(sides.actual)]
        super().__init__(
            sides.actual.select(
                *output_cols, sides.content(sides.actual).alias("state")
            ),
            folder,
        )
        self._origin = self.standing_table(
            "origin", get_expected_states(sides, row_id), self._keys
        )
        self._partners = BatchTable(
            self.spark, f"{folder}/partners", self._origin.schema
        )
        fields = [
            self._origin.schema[row_id],
            *(self.arrivals.schema[name] for name in output_cols),
        ]
        self.statuses = BatchTable(
            self.spark,
            f"{folder}/statuses",
            StructType(fields).add(STATUS_COLUMN, "string"),
        )

    def process(self, batch_id: int, batch_df: DataFrame) -> None:
        self._partners.append(batch_id, self._origin.rows_of(batch_df))
        joined_df = salted_join(
            batch_df, self._partners.read_batch(batch_id), self._keys, "left"
        )
        self.statuses.append(
            batch_id,
            joined_df.withColumn(
                STATUS_COLUMN, classify_state(col("wanted"), col("state"))
            ),
        )

    def result(self) -> DataFrame:
        """Return the audit as if the load ended now: all statuses so far, plus unmatched origin rows as MISSING."""
        missing_df = (
            self._origin.read()
            .join(self._partners.read(), self._row_id, "left_anti")
            .drop("wanted")
        )
        return self.statuses.read().unionByName(
            missing_df.withColumn(STATUS_COLUMN, lit(MISSING)), allowMissingColumns=True
        )


class LoadDeadlineMonitor(StreamingJob):
    """Checks that each extracted row is loaded by its deadline, regardless of which event arrives first.

    ``extracts`` streams (``row_id``, ``extracted_at``) and ``loads`` streams (``key``, ``loaded_at``);
    the static table ``translation_df`` maps each ``row_id`` to its ``key``. A load is on time if it falls
    between ``clock_drift`` before the extraction and ``deadline`` after it.

    Event history is stored in a table because a stream-stream join would process a hot key in a single
    task and cross join its extracts and loads. Each batch reads only the history near its own date range.
    """

    def __init__(
        self,
        extracts: DataFrame,
        loads: DataFrame,
        translation_df: DataFrame,
        folder: str,
        deadline: timedelta = timedelta(hours=24),
        clock_drift: timedelta = timedelta(minutes=5),
    ):
        super().__init__(
            extracts.drop("key").unionByName(
                loads.drop("row_id"), allowMissingColumns=True
            ),
            folder,
        )
        self._deadline = deadline
        self._clock_drift = clock_drift
        self._translation = self.standing_table(
            "translation", translation_df, ["row_id"]
        )
        fields = [
            self.arrivals.schema[name]
            for name in ("row_id", "key", "extracted_at", "loaded_at")
        ]
        event_schema = StructType([*fields]).add("day", "date")
        self._events = GrowingTable(
            self.spark, f"{folder}/events", event_schema, ["key"], sort_by=["day"]
        )
        verdict_schema = StructType([*fields]).add("verdict", "string")
        self.verdicts = KeyedTable(
            self.spark, f"{folder}/verdicts", verdict_schema, ["row_id"]
        )

    def process(self, batch_id: int, batch_df: DataFrame) -> None:
        extracts_df = batch_df.filter(_is_extract()).drop("key")
        keys_df = self._translation.rows_of(extracts_df)
        events_df = extracts_df.join(keys_df, "row_id", "left").unionByName(
            batch_df.filter(_is_load())
        )
        first_day, last_day = self._record(batch_id, events_df)
        with workspace(self.spark, "deadline-history") as store:
            self.verdicts.upsert(
                batch_id,
                self._judge(
                    self._with_related_history(batch_id, first_day, last_day, store)
                ),
            )

    def result(self, now: datetime | None = None) -> DataFrame:
        """Return each row's earliest on-time load and verdict. Given ``now``, unloaded rows not yet due are PENDING."""
        verdicts_df = self.verdicts.read()
        if now is None:
            return verdicts_df
        is_within_deadline = col("extracted_at") + lit(self._deadline) >= lit(
            now.isoformat()
        ).cast("timestamp_ntz")
        pending = when(col("loaded_at").isNull() & is_within_deadline, PENDING)
        return verdicts_df.withColumn("verdict", coalesce(pending, "verdict"))

    def _record(
        self, batch_id: int, events_df: DataFrame
    ) -> tuple[date | None, date | None]:
        """Append a batch's events and return their min and max dates, observed during the write."""
        date_aggs = F.min("day").alias("first"), F.max("day").alias("last")
        dated_df = events_df.withColumn(
            "day", coalesce("extracted_at", "loaded_at").cast("date")
        )
        is_retry = self._events.has(batch_id)
        self._events.append(
            batch_id, dated_df.observe(observation := Observation(), *date_aggs)
        )
        # A retried batch is not written again, so the observation collects no metrics.
        date_range = (
            self._events.read_batch(batch_id).agg(*date_aggs).first()
            if is_retry
            else observation.get
        )
        return date_range["first"], date_range["last"]

    def _with_related_history(
        self, batch_id: int, first_day: date | None, last_day: date | None, store: Store
    ) -> DataFrame:
        """Return a batch's events, earlier extracts they may match, and earlier loads relevant to either.

        The earlier events are materialized so the history is scanned once, although ``_judge`` reads them twice.
        """
        new_events_df = self._events.read_batch(batch_id)
        if first_day is None or batch_id == 0:
            return new_events_df

        def is_within_days(days: int) -> Column:
            return col("day").between(
                date_sub(lit(first_day), days), date_add(lit(last_day), days)
            )

        window_days = (self._deadline + self._clock_drift).days + 1
        is_in_window = is_within_days(2 * window_days) & (
            is_within_days(window_days) | col("loaded_at").isNotNull()
        )
        history_df = self._events.rows_of(
            new_events_df.dropna(subset="key"), through=batch_id - 1
        ).filter(is_in_window)
        return new_events_df.unionByName(store(history_df))

    def _judge(self, events_df: DataFrame) -> DataFrame:
        """Match each extract to its earliest on-time load, using an as-of lookup instead of a pairwise join."""
        extracted_at = col("extracted_at")
        loaded_at = col("loaded_at")
        next_load = col("next_load")
        events_df = events_df.withColumn(
            "since", coalesce(loaded_at, extracted_at - lit(self._clock_drift))
        )
        # Extracts with the same key and timestamp share one lookup. On a tie, the load sorts after the extract.
        timeline_df = (
            events_df.filter(col("key").isNotNull())
            .select("key", "since", loaded_at)
            .distinct()
        )
        timeline_df = with_nearest_value(
            timeline_df,
            ["key"],
            ["since", "loaded_at"],
            loaded_at,
            "next_load",
            following=True,
        )
        next_loads_df = timeline_df.filter(loaded_at.isNull()).drop("loaded_at")
        is_on_time = next_load <= extracted_at + lit(self._deadline)
        return join_null_safe(
            events_df.filter(_is_extract()), next_loads_df, ["key", "since"]
        ).withColumns(
            {
                "loaded_at": when(is_on_time, next_load),
                "verdict": when(is_on_time, ON_TIME).otherwise(OVERDUE),
            }
        )


def _is_extract() -> Column:
    """Return a predicate for extract events that can be pushed down to skip load files.

    A batch writes extracts and loads to separate files, but Spark does not push ``timestamp_ntz`` filters to Parquet.
    It does push down the second condition, which holds for every extract because its key is derived from its ID.
    """
    return col("extracted_at").isNotNull() & (
        col("row_id").isNotNull() | col("key").isNull()
    )


def _is_load() -> Column:
    """Return a predicate for load events. Their ``row_id`` is always null, which lets a scan skip extract files."""
    return col("loaded_at").isNotNull() & col("row_id").isNull()
