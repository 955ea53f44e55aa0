"""Parquet tables with idempotent, exactly-once batch appends.

Each write attempt goes to a new directory, which becomes visible only after a marker file commits it.
A job that fails mid-write therefore leaves the table unchanged, no data is overwritten, and write cost
scales with the batch size rather than the table size.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tieout.storage import files

BATCH_COLUMN = "batch"


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame with exact size statistics from a small collection of literal rows."""
    struct = _to_struct_type(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


class BatchTable:
    """An append-only table. Appending an already committed batch ID is a no-op."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = _to_struct_type(schema).toNullable()

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(self._committed_folders())

    def next_batch(self) -> int:
        """Return the highest committed batch ID plus one, or 0 if there are no batches."""
        return max(self._committed_folders(), default=-1) + 1

    def has(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` has been committed."""
        return bool(self._committed_folders(batch_id))

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append ``df`` as batch ``batch_id``, dropping columns that are not in the table schema."""
        if self.has(batch_id):
            return
        attempt_id = f"{batch_id}_{uuid.uuid4().hex}"
        self._write(
            df.select(self.schema.names).to(self.schema), self._folder(attempt_id)
        )
        files.write_text(self.spark, f"{self.path}/_committed/{attempt_id}", "")

    def read(self, through: int | None = None) -> DataFrame:
        """Read the table, optionally as of batch ``through`` (inclusive)."""
        return self._numbered_rows(through).drop(BATCH_COLUMN)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows of a single committed batch."""
        return self.spark.read.schema(self.schema).parquet(
            self._committed_folders(batch_id)[batch_id]
        )

    def _write(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder)

    def _numbered_rows(self, through: int | None) -> DataFrame:
        committed = self._committed_folders()
        return self._read_batches(
            [
                committed[batch_id]
                for batch_id in committed
                if through is None or batch_id <= through
            ]
        )

    def _read_batches(self, folders: Sequence[str]) -> DataFrame:
        schema = StructType([*self.schema]).add(BATCH_COLUMN, "string")
        if folders:
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*folders)
            )
        else:
            df = create_small_df(self.spark, [], schema)
        return df.withColumn(
            BATCH_COLUMN, substring_index(BATCH_COLUMN, "_", 1).cast("long")
        )

    def _committed_folders(self, batch_id: int | str = "*") -> dict[int, str]:
        marker_names = files.glob_names(
            self.spark, f"{self.path}/_committed/{batch_id}_*"
        )
        return {
            int(name.partition("_")[0]): self._folder(name) for name in marker_names
        }

    def _folder(self, attempt_id: str) -> str:
        return f"{self.path}/{BATCH_COLUMN}={attempt_id}"


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
