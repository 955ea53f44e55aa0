"""Base class for streaming audits, which write each micro-batch exactly once to tables in a job folder."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tieout.storage.growing import GrowingTable
from tieout.storage.tables import BatchTable

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_SETTINGS = {
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(ABC):
    """A job that can stop at any point and resume from the same folder without losing or duplicating rows.

    Jobs never set an event-time watermark, because an audit must not drop late rows.
    """

    output_mode = "append"

    def __init__(self, stream_df: DataFrame, folder: str):
        self.spark = stream_df.sparkSession
        self.folder = folder
        self.arrivals = BatchTable(self.spark, f"{folder}/arrivals", stream_df.schema)
        self._stream = stream_df

    @abstractmethod
    def process(self, batch_id: int, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the job's tables. Must be idempotent, as a batch may be retried."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for the batches processed so far."""

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or with ``availableNow`` if omitted."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self._stream.writeStream.outputMode(self.output_mode)
            .foreachBatch(self._take)
            .trigger(**trigger)
        )
        with _use_rocksdb_state_store(self.spark):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start().awaitTermination()

    def standing_table(
        self, name: str, df: DataFrame, keys: Sequence[str]
    ) -> GrowingTable:
        """Snapshot ``df`` by ``keys`` on first use, so batches and restarts see the same data without recomputing it."""
        table = GrowingTable(self.spark, f"{self.folder}/{name}", df.schema, keys)
        table.append(0, df)
        return table

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Materialize the batch before processing it, so its size is known and its joins can adapt to skew."""
        if self.arrivals.has(batch_id):
            # Stateful operators commit their state only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        self.arrivals.append(batch_id, batch_df)
        self.process(batch_id, self.arrivals.read_batch(batch_id))


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Replace the default state store with RocksDB for queries started here, as per-change state outgrows the heap."""
    is_on_heap = spark.conf.get(STATE_STORE_SETTING).endswith(
        "HDFSBackedStateStoreProvider"
    )
    previous_conf = {
        name: spark.conf.get(name, None) for name in ROCKSDB_SETTINGS if is_on_heap
    }
    for name in previous_conf:
        spark.conf.set(name, ROCKSDB_SETTINGS[name])
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
