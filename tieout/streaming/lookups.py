"""Incrementally update an ID translation while its lookup table is still being written."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tieout.mapping.spec import IdMap
from tieout.operators.lookup import (
    Lookup,
    apply_dedupe_strategies,
    merge_tallies,
    count_entries,
)
from tieout.storage.growing import GrowingTable, KeyedTable
from tieout.streaming.job import StreamingJob


class LiveTranslation(StreamingJob):
    """Maintains each source ID's result under every deduplication strategy. ``lookup.table`` is the input stream.

    Each batch appends its entry counts, then recomputes the affected source IDs from their cumulative counts.
    """

    def __init__(self, lookup: Lookup, idmap: IdMap, folder: str):
        entries_df = lookup.entries(idmap)
        super().__init__(entries_df, folder)
        counts_df = count_entries(entries_df)
        self._tallies = GrowingTable(
            self.spark,
            f"{folder}/tallies",
            counts_df.schema,
            ["source"],
            condense=merge_tallies,
        )
        self.translation = KeyedTable(
            self.spark,
            f"{folder}/translation",
            apply_dedupe_strategies(counts_df).schema,
            ["source"],
        )

    def process(self, batch_id: int, batch_df: DataFrame) -> None:
        self._tallies.append(batch_id, count_entries(batch_df))
        affected_counts_df = self._tallies.rows_of(
            self._tallies.read_batch(batch_id), through=batch_id
        )
        self.translation.upsert(
            batch_id, apply_dedupe_strategies(merge_tallies(affected_counts_df))
        )

    def result(self) -> DataFrame:
        return self.translation.read()
