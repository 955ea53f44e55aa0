"""Render and write the colour-coded HTML report on the executors, in pages small enough for a browser.

Pagination requires no shuffle. Each task numbers its rows, and Spark's writer starts a new file after a fixed
number of lines. The first line of each file includes the page header and the last line includes the footer.
Long rows are padded with blank lines so that they count towards the page limit in proportion to their size.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from html import escape
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    floor,
    format_string,
    from_json,
    get,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    sequence,
    spark_partition_id,
    when,
)

from tieout.functions.headers import named
from tieout.functions.status import (
    COUNT_COLUMN_BY_STATUS,
    STATUS_COUNT_COLUMNS,
    EXTRA,
    MATCH,
    MISMATCH,
    MISSING,
    STATUS_COLUMN,
    first_matching_label,
)
from tieout.functions.text import escape_html
from tieout.operators.compare import HASH_ACTUAL, HASH_EXPECTED
from tieout.session import concurrently
from tieout.sinks import html_index
from tieout.sinks.html_index import (
    ENTRY_COLUMNS,
    HTML_FOOTER,
    render_header_row,
    build_index_body,
)
from tieout.storage import files
from tieout.storage.scratch import checkpoint

# Background colour for each status.
STATUS_COLOURS = {
    MATCH: "#C6F6D5",
    MISMATCH: "#FED7D7",
    MISSING: "#FEEBC8",
    EXTRA: "#BEE3F8",
}
DEFAULT_COLOUR = "white"

STATUS_DESCRIPTIONS = {
    MATCH: "arrived intact",
    MISMATCH: "arrived with other values",
    MISSING: "only in the origin",
    EXTRA: "only in the destination",
}

PAGE_ROWS = 2_000
PAGE_BYTES = 2_000_000

# Page file name, formatted with the partition ID and the page number within that partition.
PAGE_NAME_FORMAT = "part-%06d-%06d.html"

# The low bits of monotonically_increasing_id hold the row index within a partition.
ROW_INDEX_MASK = (1 << 33) - 1

STYLE = (
    "body{font:14px system-ui,sans-serif;margin:2em}table{border-collapse:collapse;margin:1em 0}"
    "th,td{border:1px solid #999;padding:.2em .6em;text-align:left;white-space:pre-wrap}"
)


@dataclass(frozen=True)
class Paging:
    """Page size limits: at most ``rows`` rows and, if set, ``text_bytes`` bytes of text excluding the last row."""

    rows: int = PAGE_ROWS
    text_bytes: int | None = PAGE_BYTES


@dataclass(frozen=True)
class HtmlReport:
    """Metadata for a written report: the legend's status counts and an index with one row per page."""

    counts: dict[str, int]
    pages: DataFrame


def status_colour(status: Column) -> Column:
    """Return the row background colour for ``status``."""
    return first_matching_label(
        {colour: status == name for name, colour in STATUS_COLOURS.items()},
        DEFAULT_COLOUR,
    )


def render_rows(detail: DataFrame, paging: Paging = Paging()) -> DataFrame:
    """Return each report row with its ``_colour``, escaped ``_cells``, ``_html`` markup and ``_page`` file name.

    Pages follow the order of ``detail``, which must be checkpointed so that repeated reads are deterministic.
    """
    rendered_df = _with_markup(
        _paginate_lines(detail, paging).filter("_is_row"), _get_display_columns(detail)
    )
    return rendered_df.withColumn("_page", _page_name())


def repartition_by_page(detail: DataFrame, page_rows: int) -> DataFrame:
    """Repartition ``detail`` so that paginating by row count fills every page but the last. Requires a shuffle."""
    numbered_df = detail.withColumns(
        {"_part": spark_partition_id(), "_line": _row_index_in_partition()}
    )
    partition_sizes = dict(sorted(numbered_df.groupBy("_part").count().collect()))
    globally_numbered_df = numbered_df.withColumn(
        "_line",
        _lookup_by_partition(
            partition_sizes, accumulate(partition_sizes.values(), initial=0)
        )
        + col("_line"),
    )
    repartitioned_df = globally_numbered_df.repartitionByRange(
        floor(col("_line") / page_rows)
    ).sortWithinPartitions("_line")
    return checkpoint(repartitioned_df.select(*map(named, detail.columns)))


def write_pages(
    detail: DataFrame,
    keys: Sequence[str],
    path: str,
    label: str,
    stamp: str,
    *,
    counts: dict[str, int] | None = None,
    paging: Paging = Paging(),
    mode: str = "errorifexists",
) -> HtmlReport:
    """Write the pages defined by ``render_rows``, plus an ``index.html`` with the legend and page links.

    The legend shows ``counts`` if provided, and otherwise the row counts by status in ``detail``.
    """
    spark = detail.sparkSession
    display_columns = _get_display_columns(detail)
    lines = _paginate_lines(detail, paging)
    pages = checkpoint(_summarize_pages(lines, keys))
    # Collect only one row per partition, regardless of report size.
    partition_aggs = [
        F.max("_line").alias("last_line"),
        *[F.sum(name).alias(name) for name in STATUS_COUNT_COLUMNS],
    ]
    partition_stats = {
        stats[0]: stats
        for stats in sorted(pages.groupBy("_part").agg(*partition_aggs).collect())
    }
    counts = counts or {
        status: sum(stats[name] for stats in partition_stats.values())
        for status, name in COUNT_COLUMN_BY_STATUS.items()
    }
    overview = _render_overview(label, stamp, counts)

    page_offsets = list(
        accumulate(
            (stats.last_line // paging.rows + 1 for stats in partition_stats.values()),
            initial=0,
        )
    )

    def write_detail_pages() -> None:
        last_line = _lookup_by_partition(
            partition_stats, (stats.last_line for stats in partition_stats.values())
        )
        html_df = _with_markup(lines, display_columns).select(
            _render_page_text(overview, display_columns, paging, last_line)
        )
        html_df.write.option("maxRecordsPerFile", paging.rows).mode(mode).text(path)
        part_files = files.list_text_part_files(spark, path)
        files.move_all(
            spark,
            {
                file: f"{path}/{PAGE_NAME_FORMAT % page}"
                for page, file in part_files.items()
            },
        )

    def build_index() -> tuple[DataFrame, str]:
        link_columns = {
            "page_no": _lookup_by_partition(partition_stats, page_offsets)
            + col("_number")
            + 1,
            "page": _page_name(),
        }
        entries = pages.withColumns(link_columns).select(*ENTRY_COLUMNS)
        return entries, build_index_body(entries, page_offsets[-1], path, overview)

    # A multi-level index writes part files to the same folder, so it must run after the detail pages are written.
    steps = [write_detail_pages, build_index] if partition_stats else [build_index]
    entries, body = concurrently(
        spark, *steps, at_once=2 if page_offsets[-1] <= html_index.INDEX_ENTRIES else 1
    )[-1]
    files.write_text(
        spark,
        f"{path}/index.html",
        f"{overview}{body}{HTML_FOOTER}\n",
        replace=mode == "overwrite",
    )
    return HtmlReport(counts, entries)


def _page_name() -> Column:
    return format_string(PAGE_NAME_FORMAT, "_part", "_number")


def _render_page_text(
    overview: str, display_columns: Sequence[str], paging: Paging, last_line: Column
) -> Column:
    line_in_page = col("_line") % paging.rows
    return concat_ws(
        "\n",
        when(
            line_in_page == 0,
            f"{overview}<table>\n{render_header_row([*display_columns, STATUS_COLUMN])}",
        ),
        when(col("_is_row"), col("_html")),
        when(
            (line_in_page == paging.rows - 1) | (col("_line") == last_line),
            f"</table>\n{HTML_FOOTER}",
        ),
    )


def _paginate_lines(detail: DataFrame, paging: Paging) -> DataFrame:
    """Pad long rows with blank lines, then assign each line its ``_part``, ``_line`` and page ``_number``."""
    display_columns = [named(name) for name in _get_display_columns(detail)]
    row_bytes = octet_length(
        concat_ws("", *[column.cast("string") for column in display_columns])
    )
    padding_count = (
        floor(row_bytes / (paging.text_bytes / paging.rows))
        if paging.text_bytes
        else lit(0)
    )
    lines = detail.select(
        *display_columns,
        STATUS_COLUMN,
        explode(sequence(lit(0), padding_count)).alias("_blank"),
    )
    numbered_df = lines.withColumns(
        {
            "_is_row": col("_blank") == 0,
            "_part": spark_partition_id(),
            "_line": _row_index_in_partition(),
        }
    )
    return numbered_df.withColumn("_number", floor(col("_line") / paging.rows))


def _summarize_pages(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    key = (
        named(keys[0]).cast("string")
        if len(keys) == 1
        else concat_ws(", ", *map(named, keys))
    )
    row_line = when(col("_is_row"), col("_line"))
    return lines.groupBy("_part", "_number").agg(
        F.max("_line").alias("_line"),
        min_by(key, row_line).alias("first_key"),
        max_by(key, row_line).alias("last_key"),
        *[
            count_if(col("_is_row") & (col(STATUS_COLUMN) == status)).alias(name)
            for status, name in COUNT_COLUMN_BY_STATUS.items()
        ],
    )


def _row_index_in_partition() -> Column:
    return monotonically_increasing_id().bitwiseAND(ROW_INDEX_MASK)


def _lookup_by_partition(partition_ids: Iterable[int], values: Iterable[int]) -> Column:
    """Look up the value for each row's ``_part`` in a literal array."""
    value_by_partition = dict(zip(partition_ids, values))
    lookup_array = [
        value_by_partition.get(partition_id, 0)
        for partition_id in range(max(value_by_partition, default=0) + 1)
    ]
    return get(from_json(lit(json.dumps(lookup_array)), "array<long>"), "_part")


def _with_markup(lines: DataFrame, display_columns: Sequence[str]) -> DataFrame:
    colour = status_colour(col(STATUS_COLUMN))
    cells = [escape_html(named(name).cast("string")) for name in display_columns]
    html = concat(
        lit('<tr style="background-color:'),
        colour,
        lit('"><td>'),
        concat_ws("</td><td>", *cells, STATUS_COLUMN),
        lit("</td></tr>"),
    )
    return lines.withColumns({"_colour": colour, "_cells": array(cells), "_html": html})


def _get_display_columns(detail: DataFrame) -> list[str]:
    """Return the data column names. Hashes are not human-readable, so they appear only in the CSV report."""
    return [
        name
        for name in detail.columns
        if name not in (HASH_EXPECTED, HASH_ACTUAL, STATUS_COLUMN)
    ]


def _render_overview(label: str, stamp: str, counts: Mapping[str, int]) -> str:
    legend = "\n".join(
        f'<tr><th style="background:{colour}"><a href="index.html#{status}">{status}</a></th>'
        f"<td>{STATUS_DESCRIPTIONS[status]}</td><td>{counts[status]}</td></tr>"
        for status, colour in STATUS_COLOURS.items()
    )
    return (
        f'<!DOCTYPE html>\n<html lang="en"><head><meta charset="utf-8"><title>{escape(label)}</title>'
        f"<style>{STYLE}</style></head><body>\n<h1>{escape(label)}</h1>\n<p>Run {escape(stamp)}</p>\n"
        f"<table>\n{render_header_row(['Status', 'Meaning', 'Rows'])}\n{legend}\n</table>\n"
    )
