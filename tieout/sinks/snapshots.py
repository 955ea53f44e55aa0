"""Immutable table snapshots for rerunning an audit on the same data."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tieout.errors import AuditError
from tieout.sources.csv_files import DIALECT, read_written_csv

FORMATS = ("csv", "parquet")
STAMP_FORMAT = "%Y%m%d_%H%M%S"


def new_stamp() -> str:
    """Return the current UTC timestamp, formatted for use in output names."""
    return datetime.now(UTC).strftime(STAMP_FORMAT)


def write_snapshot(
    df: DataFrame,
    folder: str,
    name: str,
    file_format: str = "csv",
    *,
    stamped: bool = True,
) -> str:
    """Write ``df`` to ``<folder>/<name>[_<stamp>]`` and return that path. Never overwrites."""
    _validate_format(file_format)
    path = f"{folder}/{name}_{new_stamp()}" if stamped else f"{folder}/{name}"
    df.write.format(file_format).options(
        **(DIALECT if file_format == "csv" else {})
    ).save(path)
    return path


def read_snapshot(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "csv"
) -> DataFrame:
    """Read a snapshot. Values round-trip unchanged, except that empty strings in CSV are read as null."""
    _validate_format(file_format)
    if file_format == "csv":
        return read_written_csv(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def _validate_format(file_format: str) -> None:
    if file_format not in FORMATS:
        raise AuditError(
            f"Unknown snapshot format {file_format!r}; expected one of {', '.join(FORMATS)}"
        )
