"""Backfill a streaming job by replaying existing tables as files in arrival order."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tieout.operators.timeline import arrival_batch
from tieout.storage import files
from tieout.streaming.job import StreamingJob

NUM_DELIVERIES = 3


class Replay:
    """Replays a table as a file-source ``stream``, one batch at a time.

    All batches are staged once and then moved to the input directory, so the stream never reads a partial batch.
    A replay recreated on the same folder resumes with the remaining batches.
    """

    def __init__(
        self,
        rows: DataFrame,
        arrival_col: str,
        folder: str,
        num_deliveries: int = NUM_DELIVERIES,
    ):
        self._spark = rows.sparkSession
        self._staged = f"{folder}/staged"
        self._inbox = f"{folder}/inbox"
        if not files.exists(self._spark, self._staged):
            temp_path = f"{folder}/writing-{uuid.uuid4().hex}"
            batched_df = rows.withColumn(
                "delivery", arrival_batch(rows, arrival_col, num_deliveries)
            )
            batched_df.write.partitionBy("delivery").parquet(temp_path)
            files.move(self._spark, temp_path, self._staged)
        files.make_folder(self._spark, self._inbox)
        self.stream = self._spark.readStream.schema(rows.schema).parquet(
            self._inbox, recursiveFileLookup=True
        )

    def waiting(self) -> list[int]:
        """Return the IDs of the batches that are still staged, in ascending order."""
        partition_names = files.glob_names(self._spark, f"{self._staged}/delivery=*")
        return sorted(int(name.removeprefix("delivery=")) for name in partition_names)

    def deliver(self) -> None:
        """Move the next staged batch, if any, to the input directory."""
        if pending_ids := self.waiting():
            files.move(
                self._spark,
                f"{self._staged}/delivery={pending_ids[0]}",
                f"{self._inbox}/{pending_ids[0]}",
            )


def backfill(job: StreamingJob, *replays: Replay) -> DataFrame:
    """Run ``job`` over every staged batch and return its result.

    The job stops after each batch and restarts from its checkpoint, as it would on a schedule.
    """
    while True:
        for replay in replays:
            replay.deliver()
        job.catch_up()
        if not any(replay.waiting() for replay in replays):
            return job.result()
