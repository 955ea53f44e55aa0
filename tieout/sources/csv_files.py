"""Readers for CSV exports: a single file, or a folder of part files that each start with the header.

Record boundaries follow the rules in ``csv_lines``, regardless of file size. A single carriage return before the
line feed is part of the line ending, so LF, CRLF and mixed files parse identically. Empty lines are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    broadcast,
    col,
    get,
    left,
    length,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructType

from tieout.errors import SourceError
from tieout.functions.csv_text import cell_value, inferred_type, parse_cell, split_cells
from tieout.functions.headers import clean_name, fold_name, require_distinct_names
from tieout.functions.status import first_matching_label
from tieout.functions.text import strip_to_null
from tieout.sources.csv_lines import (
    POSITION,
    join_open_lines,
    leaves_cell_open,
    stored_lines,
)
from tieout.storage import files
from tieout.storage.tables import create_small_df

# CSV output options: quotes are doubled and nothing is trimmed. Spark's defaults would hide whitespace padding.
DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "multiLine": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Missing-value markers written by spreadsheets, C libraries and DataFrame tools.
COMMON_NULL_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

RAW_RECORD = "raw_record"
PROBLEM = "problem"
TOO_MANY_CELLS = "too_many_cells"


@dataclass(frozen=True)
class CsvRecords:
    """CSV ``records`` excluding file headers, each with its position, ``raw_record`` and ``cells`` array."""

    records: DataFrame
    # Header cells for each file, and the maximum cell count across all records.
    headers: list[list[str]]
    widest: int

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        path: str,
        name: str | None = None,
        *,
        crlf: bool = True,
    ) -> CsvRecords:
        """Read all files under ``path``. If ``crlf`` is false, carriage returns are always treated as data."""
        _require_file(spark, path, name or path)
        lines = stored_lines(spark, path)
        records = _trim_and_split_records(lines, crlf)
        file_stats = _describe_files(records)
        if any(stats.has_open_lines for stats in file_stats):
            records = _trim_and_split_records(join_open_lines(lines), crlf)
            file_stats = _describe_files(records)

        header_positions = [
            (stats.file, stats.header.block, stats.header.line) for stats in file_stats
        ]
        headers = create_small_df(
            spark, header_positions, lines.select(*POSITION).schema
        )
        # Safe to broadcast: one row per file, comparable to the file listing Spark already keeps in memory.
        data_records = records.join(broadcast(headers), list(POSITION), "left_anti")
        return cls(
            data_records,
            [stats.header.cells for stats in file_stats],
            max((stats.widest for stats in file_stats), default=0),
        )


@dataclass(frozen=True)
class CsvExport:
    """A validated CSV export with a cleaned ``header`` and ``records`` in the ``CsvRecords`` format."""

    header: list[str]
    records: DataFrame

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        name: str | None = None,
        *,
        crlf: bool = True,
    ) -> CsvExport:
        """Read an export once and materialize it in shared storage.

        Raises an error if the file or header is missing, column names collide, headers differ between part
        files, or a record has more cells than the header.
        """
        name = name or path
        parsed = CsvRecords.read(spark, path, name, crlf=crlf)
        if not parsed.headers:
            raise SourceError(f"{name} has no header")
        if len({tuple(map(fold_name, cells)) for cells in parsed.headers}) > 1:
            raise SourceError(f"The parts of {name} have different headers")
        header = [clean_name(cell) for cell in parsed.headers[0]]
        require_distinct_names(header, name)
        if parsed.widest > len(header):
            raise SourceError(f"{name} has records with more cells than its header")
        return cls(header, parsed.records)

    def table(
        self,
        *,
        infer_types: bool = False,
        order_column: str | None = None,
        null_markers: Sequence[str] = (),
    ) -> DataFrame:
        """Return the export as a DataFrame. Columns are strings unless ``infer_types`` infers types from all rows.

        A cell is null if it is empty or exactly matches one of ``null_markers``. If set, ``order_column`` adds
        a column for sorting the rows in file order.
        """
        cells = [
            _parse_cell(position, null_markers) for position in range(len(self.header))
        ]
        if infer_types:
            types = self.records.agg(*map(inferred_type, cells)).first()
            cells = [cell.cast(data_type) for cell, data_type in zip(cells, types)]
        order_exprs = [struct(*POSITION).alias(order_column)] if order_column else []
        return self.records.select(
            *[cell.alias(name) for cell, name in zip(cells, self.header)], *order_exprs
        )


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    infer_types: bool = False,
    order_column: str | None = None,
    null_markers: Sequence[str] = (),
) -> DataFrame:
    """Validate a CSV export and return it as a DataFrame; see ``CsvExport``."""
    export = CsvExport.load(spark, path)
    return export.table(
        infer_types=infer_types, order_column=order_column, null_markers=null_markers
    )


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read CSV written by this library, failing on any record that does not match ``schema``."""
    _require_file(spark, path, path)
    return spark.read.options(
        **DIALECT, recursiveFileLookup=True, mode="FAILFAST", lineSep="\n"
    ).csv(path, schema)


def read_typed_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    patterns: dict[str, str] | None = None,
    *,
    crlf: bool = True,
) -> DataFrame:
    """Read a manually edited export, applying ``schema`` by position and adding ``problem`` and ``raw_record``.

    Non-string cells are trimmed and become null if blank. Otherwise they must use their type's standard format
    or match their entry in ``patterns``. For invalid records, ``problem`` is ``too_many_cells`` or the name of
    the first invalid column, ``raw_record`` holds the original text, and all data columns are null.
    """
    values = {}
    error_conditions = {TOO_MANY_CELLS: array_size("cells") > len(schema)}
    for position, field in enumerate(schema):
        cell = _parse_cell(position)
        if isinstance(field.dataType, StringType):
            values[field.name] = cell
        else:
            values[field.name] = parse_cell(
                strip_to_null(cell), field.dataType, (patterns or {}).get(field.name)
            )
            error_conditions[field.name] = (
                strip_to_null(cell).isNotNull() & values[field.name].isNull()
            )
    is_valid = col(PROBLEM).isNull()
    records = CsvRecords.read(spark, path, crlf=crlf).records
    return records.withColumn(PROBLEM, first_matching_label(error_conditions)).select(
        *[when(is_valid, value).alias(name) for name, value in values.items()],
        PROBLEM,
        when(~is_valid, col(RAW_RECORD)).alias(RAW_RECORD),
    )


def _parse_cell(position: int, null_markers: Sequence[str] = ()) -> Column:
    return cell_value(get("cells", position), null_markers)


def _trim_and_split_records(lines: DataFrame, crlf: bool) -> DataFrame:
    text = col("text")
    raw_record = (
        when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
        if crlf
        else text
    )
    records = lines.select(*POSITION, raw_record.alias(RAW_RECORD)).filter(
        col(RAW_RECORD) != ""
    )
    return records.withColumn("cells", split_cells(col(RAW_RECORD)))


def _describe_files(records: DataFrame) -> list[Row]:
    file_stats = records.groupBy("file").agg(
        F.min(struct("block", "line", "cells")).alias("header"),
        F.max(array_size("cells")).alias("widest"),
        bool_or(leaves_cell_open(col(RAW_RECORD))).alias("has_open_lines"),
    )
    return sorted(file_stats.collect())


def _require_file(spark: SparkSession, path: str, name: str) -> None:
    if not files.exists(spark, path):
        raise SourceError(f"File not found: {name}")
