"""Tests for report and snapshot output files, read without Spark where possible."""

import csv
import html
import re
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, repeat, when

from tests.support import run_query, to_multiset, rows_of
from tieout import AuditError, ColumnRule, Mapping, Reports, map_sides
from tieout.functions.status import STATUS_COLUMN, STATUSES
from tieout.plans import reports as report_jobs
from tieout.sinks import html_index
from tieout.sinks.html_pages import (
    STATUS_COLOURS,
    PAGE_BYTES,
    PAGE_ROWS,
    Paging,
    render_rows,
    write_pages,
)
from tieout.sinks.snapshots import read_snapshot, write_snapshot

STAMP = "20260102_030405"
MAPPING = Mapping(
    ColumnRule("k", "k_expected", is_key=True), ColumnRule("v", "cost_actual")
)

# Synthetic strings that a writer could incorrectly trim, split, unescape or emit as executable markup.
EDGE_CASE_VALUES = [
    " a ",
    'say "hi", \\',
    "two\nlines",
    "cr\rlf\r\n",
    "<script>&",
    "Муки",
    "\ta\fb",
    '\0",',
    "#",
    "\\N",
    '""',
]


def read_whole(path):
    return path.read_bytes().decode()


@pytest.fixture
def written(spark, table, tmp_path):
    origin = table("k int, v string", *enumerate(EDGE_CASE_VALUES), (50, "gone"))
    destination = table(
        "k_expected int, cost_actual string",
        (0, "a"),
        *list(enumerate(EDGE_CASE_VALUES))[1:],
    )
    reports = Reports(spark, str(tmp_path / "R&D"), STAMP)
    reports.write(map_sides(origin, destination, MAPPING))
    return reports


def test_summary_lists_observed_statuses_in_order(written):
    assert (
        read_whole(Path(written.summary_path))
        == f"{STATUS_COLUMN},count\nMATCH,10\nMISMATCH,1\nMISSING_IN_DEST,1\n"
    )


def test_combined_report_is_sorted_by_key_and_lossless(written):
    rows = []
    for part_file in sorted(Path(written.combined_path).glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    hash_columns = ["_hash_expected", "_hash_actual"]
    assert list(rows[0]) == [
        "_origin_k",
        "_origin_v",
        "k_expected",
        "cost_actual",
        *hash_columns,
        STATUS_COLUMN,
    ]
    assert [(row["k_expected"], row["_origin_v"]) for row in rows] == sorted(
        (str(key), text) for key, text in [*enumerate(EDGE_CASE_VALUES), (50, "gone")]
    )


def test_html_files_are_complete_labelled_and_escaped(written):
    documents = [
        read_whole(file).rstrip("\n")
        for file in Path(written.html_path).rglob("*.html")
    ]
    assert len(documents) >= 2
    for text in documents:
        assert (
            text.startswith("<!DOCTYPE html>")
            and text.endswith("</html>")
            and "<script>" not in text
        )
        assert all(
            fragment in text
            for fragment in (
                "<h1>R&amp;D</h1>",
                STAMP,
                "<td>10</td>",
                *STATUS_COLOURS,
                *STATUS_COLOURS.values(),
            )
        )
    assert all(
        f"<td>{html.escape(text)}</td>" in "".join(documents)
        for text in EDGE_CASE_VALUES
    )


def test_faults_only_counts_matches_but_omits_their_rows(spark, table, tmp_path):
    origin = table("k int, v string", (1, "same"), (2, "old"), (3, "gone"))
    destination = table(
        "k_expected int, cost_actual string", (1, "same"), (2, "old"), (2, "new")
    )
    reports = Reports(spark, str(tmp_path), STAMP)
    reports.write(map_sides(origin, destination, MAPPING), faults_only=True)
    combined_df = spark.read.csv(reports.combined_path, header=True).select(
        "k_expected", STATUS_COLUMN
    )
    assert rows_of(combined_df) == [("2", "MISMATCH"), ("3", "MISSING_IN_DEST")]
    assert (
        read_whole(Path(reports.summary_path))
        == f"{STATUS_COLUMN},count\nMATCH,2\nMISMATCH,1\nMISSING_IN_DEST,1\n"
    )
    (page,) = map(read_whole, Path(reports.html_path).glob("part-*.html"))
    assert "arrived intact</td><td>2</td>" in page and "same" not in page


def test_reports_are_not_overwritten(written, table):
    with pytest.raises(AnalysisException, match="already exists"):
        written.write_combined(table("a int"))


def test_empty_audit_still_writes_reports(spark, table, tmp_path):
    reports = Reports(spark, str(tmp_path), STAMP, label="Nothing")
    reports.write(map_sides(table("k int"), table("k_expected int"), MAPPING))
    assert rows_of(reports.read_summary()) == []
    assert "<h1>Nothing</h1>" in read_whole(Path(reports.html_path) / "index.html")
    assert read_whole(next(Path(reports.combined_path).glob("*.csv"))).startswith(
        "_origin_k,"
    )


def test_pages_respect_row_and_byte_limits_and_are_named_in_order(spark):
    note = repeat(lit("x"), when(col("id") % 100 < 20, 400).otherwise(1))
    detail_df = spark.range(0, 500, numPartitions=3).select(
        "id", note.alias("note"), lit("other").alias(STATUS_COLUMN)
    )
    pages = (
        render_rows(detail_df, Paging(rows=30, text_bytes=1000))
        .groupBy("_page", col("_colour").alias("colour"))
        .agg(
            count("*").alias("rows"),
            F.sum(F.length("note")).alias("size"),
            F.min("id").alias("first"),
        )
        .orderBy("_page")
        .collect()
    )
    assert all(
        page.rows <= 30 and page.size <= 1400 and page.colour == "white"
        for page in pages
    )
    assert [page.first for page in pages] == sorted(page.first for page in pages)


def test_large_report_is_paginated_into_complete_ordered_pages(spark, tmp_path):
    # The first partition fills exactly two pages. The others have variable-length rows and end with a page-sized row.
    row_count, row_index = 6 * PAGE_ROWS, col("id")
    length = when(row_index < 2 * PAGE_ROWS, 1).when(
        row_index % PAGE_ROWS == PAGE_ROWS - 1, PAGE_BYTES + 1
    )
    note = repeat(lit("x"), length.otherwise(row_index % 7 * 300).cast("int"))
    detail_df = spark.range(0, row_count, numPartitions=3).select(
        "id", note.alias("note"), lit("MATCH").alias(STATUS_COLUMN)
    )
    assert (
        write_pages(detail_df, ["id"], str(tmp_path / "report"), "Long", STAMP).counts[
            "MATCH"
        ]
        == row_count
    )

    written_rows = []
    for file in sorted(tmp_path.glob("report/part-*.html")):
        page = read_whole(file).strip()
        assert page.startswith("<!DOCTYPE html>") and page.endswith("</html>")
        assert page.count("<html") == page.count("</html>") == 1
        rows = re.findall(r"<tr style[^>]*><td>(\d+)</td><td>(x*)</td>", page)
        assert (
            len(rows) <= PAGE_ROWS
            and sum(len(text) for _, text in rows[:-1]) <= PAGE_BYTES
        )
        written_rows += [(int(row_id), file.name) for row_id, _ in rows]
    assert written_rows == sorted(rows_of(render_rows(detail_df).select("id", "_page")))
    assert len(written_rows) == row_count


def test_user_audit_rows_are_written_to_their_assigned_pages(spark, messy_data):
    rendered = report_jobs.html(spark, messy_data).collect()
    audit = run_query(
        messy_data,
        "SELECT user_id::TEXT, expected, person_id, actual, reconciliation_status FROM user_audit",
    )

    def format_cells(user_id, expected, key, actual):
        values = [user_id, *(expected or [None] * 3), key, *(actual or [None] * 3)]
        return [
            html.escape(value or "", quote=False).replace('"', "&quot;")
            for value in values
        ]

    assert to_multiset(
        (row.id, row[STATUS_COLUMN], row.colour, row.cells) for row in rendered
    ) == to_multiset(
        (row[2], row[4], STATUS_COLOURS[row[4]], format_cells(*row[:4]))
        for row in audit
    )
    for row in rendered:
        assert row.row_html.startswith(
            f'<tr style="background-color:{row.colour}"><td>'
            + "</td><td>".join(row.cells)
        )
    written_rows = [
        (page, row_html)
        for page in {row.page for row in rendered}
        for row_html in re.findall(
            r"<tr style.*?</tr>", read_whole(Path(urlparse(page).path)), re.DOTALL
        )
    ]
    assert to_multiset(written_rows) == to_multiset(
        (row.page, row.row_html) for row in rendered
    )


@pytest.mark.parametrize("index_entries", [html_index.INDEX_ENTRIES, 3])
def test_index_links_to_fixed_size_pages_and_each_status(
    spark, messy_data, tmp_path, monkeypatch, index_entries
):
    monkeypatch.setattr(html_index, "INDEX_ENTRIES", index_entries)
    pages = sorted(
        report_jobs.page_index(spark, messy_data, str(tmp_path), page_rows=20).collect()
    )
    order_by = (
        f"person_id NULLS FIRST, list_position({list(STATUSES)}, {STATUS_COLUMN})"
    )
    audit = sorted(
        run_query(
            messy_data,
            f"SELECT row_number() OVER (ORDER BY {order_by}), person_id, {STATUS_COLUMN} FROM user_audit",
        )
    )
    (report_dir,) = tmp_path.glob("users/report_*")
    assert len(pages) == -(-len(audit) // 20) > 9
    for i, page in enumerate(pages):
        _, keys, statuses = zip(*audit[20 * i : 20 * i + 20])
        assert page[:-1] == (i + 1, keys[0], keys[-1], *map(statuses.count, STATUSES))
        assert (
            tuple(
                re.findall(
                    r"<td>([A-Z_]+)</td></tr>", read_whole(report_dir / page.page)
                )
            )
            == statuses
        )

    def find_linked_pages(file, anchor):
        if file.startswith("part-"):
            return [file]
        section = (
            read_whole(report_dir / file)
            .partition(f'id="{anchor}"')[2]
            .partition("</table>")[0]
        )
        links = re.findall(r'href="(.+?)#(\w+)"', section)
        assert len(links) <= index_entries
        return [page for link in links for page in find_linked_pages(*link)]

    assert find_linked_pages("index.html", "all") == [page.page for page in pages]
    for column_index, status in enumerate(STATUSES, 3):
        assert f'href="index.html#{status}"' in read_whole(report_dir / "index.html")
        assert find_linked_pages("index.html", status) == [
            page.page for page in pages if page[column_index]
        ]


def test_empty_audit_has_no_pages(spark, empty_data):
    assert rows_of(report_jobs.page_index(spark, empty_data)) == []


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_snapshot_round_trip_preserves_data(spark, table, tmp_path, file_format):
    timestamp = datetime(2026, 3, 8, 2, 30, 0, 123456)
    records = [(text, timestamp) for text in EDGE_CASE_VALUES] + [
        ("x" * 50_000, None),
        (None, None),
    ]
    df = table("text string, at timestamp_ntz", *records)
    path = write_snapshot(df, str(tmp_path / "new" / "folder"), "users", file_format)
    assert re.fullmatch(r"users_\d{8}_\d{6}", Path(path).name)
    assert to_multiset(
        read_snapshot(spark, path, df.schema, file_format)
    ) == to_multiset(df)


def test_snapshot_timestamp_is_optional_and_unknown_format_raises(table, tmp_path):
    assert (
        write_snapshot(table("a int"), str(tmp_path), "users", stamped=False)
        == f"{tmp_path}/users"
    )
    with pytest.raises(AuditError, match="Unknown snapshot format"):
        write_snapshot(table("a int"), str(tmp_path), "users", "xlsx")
