"""Readers for control sheets, the manually maintained tables that configure an audit."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tieout.errors import SchemaError, SourceError
from tieout.functions.headers import find_column, named
from tieout.sources.csv_files import read_csv

# Session config key and default value for the control sheet row limit.
MAX_ROWS_SETTING = "spark.tieout.maxControlRows"
MAX_CONTROL_ROWS = 100_000


def collect_control_rows(sheet: DataFrame) -> list[Row]:
    """Collect a control sheet. Raises ``SourceError`` above the row limit to avoid exhausting driver memory."""
    max_rows = int(sheet.sparkSession.conf.get(MAX_ROWS_SETTING, str(MAX_CONTROL_ROWS)))
    rows = sheet.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise SourceError(
            f"A control sheet may hold at most {max_rows:,} rows, unless {MAX_ROWS_SETTING} is raised"
        )
    return rows


def read_sheet(
    spark: SparkSession,
    path: str,
    required: Mapping[str, Sequence[str]],
    optional: Mapping[str, Sequence[str]],
) -> list[tuple]:
    """Read a CSV control sheet as (row number, *required cells, *optional cells) tuples. The header is row 1."""
    sheet = read_csv(spark, path, order_column="_position")
    columns = resolve_sheet_columns(sheet, required, optional, path).values()
    rows = sorted(
        collect_control_rows(sheet.select("_position", *columns)),
        key=lambda row: row[0],
    )
    return [(row_number, *row[1:]) for row_number, row in enumerate(rows, 2)]


def resolve_sheet_columns(
    sheet: DataFrame,
    required: Mapping[str, Sequence[str]],
    optional: Mapping[str, Sequence[str]],
    sheet_name: str,
) -> dict[str, Column]:
    """Resolve each expected column by name or alias. Missing optional columns resolve to null."""
    columns = {}
    for name, aliases in {**required, **optional}.items():
        resolved_name = next(
            filter(None, (find_column(sheet, header) for header in (name, *aliases))),
            None,
        )
        if resolved_name is None and name in required:
            raise SchemaError(f"{sheet_name} lacks the column {name!r}")
        columns[name] = (
            lit(None).cast("string") if resolved_name is None else named(resolved_name)
        )
    return columns
