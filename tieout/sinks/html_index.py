"""A tree of size-limited index pages that links a report's summary to its detail pages.

Each index page lists its entries with their key range and status counts, in one section for all entries followed
by one filtered section per status. An entry links to a detail page or, in large reports, a child index page.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cache
from html import escape

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    floor,
    format_string,
    left,
    lit,
    replace,
    sort_array,
    struct,
    transform,
)

from tieout.functions.status import (
    COUNT_COLUMN_BY_STATUS,
    STATUS_COUNT_COLUMNS,
    STATUSES,
)
from tieout.functions.text import escape_html
from tieout.storage import files
from tieout.storage.scratch import materialise

INDEX_ENTRIES = 500

# Keys are truncated to this length for display.
MAX_KEY_CHARS = 80

HTML_FOOTER = "</body></html>"

ENTRY_COLUMNS = ("page_no", "first_key", "last_key", *STATUS_COUNT_COLUMNS, "page")


def build_index_body(
    entries: DataFrame, entry_count: int, path: str, header_html: str, level: int = 1
) -> str:
    """Return the index HTML for ``entry_count`` entries, which must have ``ENTRY_COLUMNS`` and be numbered from 1.

    If they do not fit on one page, child index pages starting with ``header_html`` are written to ``path`` first.
    """
    if entry_count <= INDEX_ENTRIES:
        return (
            entries.agg(_collect_sorted_entries()).select(_render_listing()).first()[0]
        )

    page_number = floor((col("page_no") - 1) / INDEX_ENTRIES) + 1
    grouped = entries.groupBy(page_number.alias("number")).agg(
        _collect_sorted_entries(),
        *[F.sum(name).alias(name) for name in STATUS_COUNT_COLUMNS],
    )
    index_pages = materialise(grouped, "report-index")
    html_df = index_pages.orderBy("number").select(
        concat(lit(header_html), _render_listing(), lit(HTML_FOOTER))
    )
    html_df.write.option("maxRecordsPerFile", 1).mode("append").text(path)
    files.move_all(
        entries.sparkSession,
        {
            part_file: f"{path}/index-{level}-{page_number}.html"
            for page_number, part_file in enumerate(
                files.list_text_part_files(entries.sparkSession, path).values(), 1
            )
        },
    )
    parent_entries = index_pages.select(
        "number",
        element_at("entries", 1)["first_key"],
        element_at("entries", -1)["last_key"],
        *STATUS_COUNT_COLUMNS,
        format_string(f"index-{level}-%d.html", "number"),
    )
    return build_index_body(
        parent_entries.toDF(*ENTRY_COLUMNS),
        math.ceil(entry_count / INDEX_ENTRIES),
        path,
        header_html,
        level + 1,
    )


def render_header_row(names: Sequence[str]) -> str:
    """Render the header row of an HTML table."""
    return "<tr>" + "".join(f"<th>{escape(name)}</th>" for name in names) + "</tr>"


def _collect_sorted_entries() -> Column:
    return sort_array(collect_list(struct(*ENTRY_COLUMNS))).alias("entries")


@cache
def _render_listing() -> Column:
    def render_entry(entry: Column) -> Column:
        keys = [
            escape_html(left(entry[name], lit(MAX_KEY_CHARS)))
            for name in ("first_key", "last_key")
        ]
        cells = concat_ws(
            "</td><td>", *keys, *[entry[name] for name in STATUS_COUNT_COLUMNS]
        )
        return format_string(
            '<tr><td><a href="%s#all">%d</a></td><td>%s</td></tr>',
            entry.page,
            entry.page_no,
            cells,
        )

    rows = transform("entries", render_entry)

    def render_section(anchor: str, title: str, count_column: str | None) -> Column:
        section_rows = (
            F.filter(rows, lambda _, index: col("entries")[index][count_column] > 0)
            if count_column
            else rows
        )
        header_html = f'<h2 id="{anchor}">{title}</h2>\n<table>\n{render_header_row(["No.", "First key", "Last key", *STATUSES])}\n'
        links = replace(
            array_join(section_rows, "\n"), lit('#all">'), lit(f'#{anchor}">')
        )
        return concat(lit(header_html), links, lit("\n</table>\n"))

    status_sections = [
        render_section(status, f"Pages with {status}", count_column)
        for status, count_column in COUNT_COLUMN_BY_STATUS.items()
    ]
    return concat(render_section("all", "All pages", None), *status_sections)
