"""Jobs that write user audit reports and snapshots, and return the written data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from tieout.functions.status import STATUS_COLUMN
from tieout.operators.compare import map_sides
from tieout.operators.stacking import union_with_label
from tieout.sinks.html_pages import render_rows
from tieout.sinks.reports import (
    Reports,
    count_by_status,
    build_report_detail,
    materialize_reconciled_rows,
)
from tieout.sinks.snapshots import FORMATS, new_stamp, read_snapshot, write_snapshot
from tieout.sources.csv_files import read_written_csv
from tieout.storage.scratch import new_scratch_path
from tieout.workforce.tables import Tables
from tieout.workforce.users import USER_MAPPING, user_audit

SNAPSHOT_COLUMNS = (
    "id",
    "email_address",
    "end_date",
    "pay_rate",
    "notes",
    "extracted_at",
)


def summary_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write row counts by status to the summary CSV and read it back."""
    reports = _create_user_reports(spark, output)
    reports.write_summary(count_by_status(user_audit(Tables(spark, data_dir))))
    return reports.read_summary()


def combined_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all reconciled rows to the combined CSV and read it back."""
    reports = _create_user_reports(spark, output)
    detail_df = _build_user_detail(Tables(spark, data_dir))
    reports.write_combined(detail_df)
    return read_written_csv(spark, reports.combined_path, detail_df.schema)


def html(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the HTML report and return each rendered row with the path of its page."""
    reports = _create_user_reports(spark, output)
    detail_df = _build_user_detail(Tables(spark, data_dir))
    reports.write_html(detail_df, USER_MAPPING.keys)
    column_renames = {"_colour": "colour", "_cells": "cells", "_html": "row_html"}
    page_path = concat(lit(f"{reports.html_path}/"), "_page").alias("page")
    return (
        render_rows(detail_df)
        .select("id", STATUS_COLUMN, *column_renames, page_path)
        .withColumnsRenamed(column_renames)
    )


def page_index(
    spark: SparkSession, data_dir: str, output: str | None = None, page_rows: int = 1000
) -> DataFrame:
    """Write an HTML report with fixed-size pages and return each page's key range, status counts and link."""
    detail_df = _build_user_detail(Tables(spark, data_dir))
    return (
        _create_user_reports(spark, output)
        .write_html(detail_df, USER_MAPPING.keys, page_rows=page_rows)
        .pages
    )


def user_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a snapshot of the raw users in every supported format and read each one back."""
    users_df = Tables(spark, data_dir)["app_user"].select(*SNAPSHOT_COLUMNS)
    output_dir = output or new_scratch_path(spark, "snapshots")

    def round_trip_snapshot(file_format: str) -> DataFrame:
        path = write_snapshot(
            users_df, f"{output_dir}/{file_format}", "users", file_format
        )
        return read_snapshot(spark, path, users_df.schema, file_format)

    return union_with_label(
        {file_format: round_trip_snapshot(file_format) for file_format in FORMATS},
        "file_format",
    )


def _create_user_reports(spark: SparkSession, output: str | None) -> Reports:
    return Reports(
        spark, f"{output or new_scratch_path(spark, 'reports')}/users", new_stamp()
    )


def _build_user_detail(tables: Tables) -> DataFrame:
    sides = map_sides(tables["app_user"], tables["person"], USER_MAPPING, tables.lookup)
    return build_report_detail(materialize_reconciled_rows(sides), sides)
