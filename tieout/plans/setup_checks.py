"""Preflight checks that validate the control sheets before running an audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.mapping import sheets
from tieout.runs import catalogue
from tieout.sources.csv_records import header_cells
from tieout.workforce.runs import control_sheets
from tieout.workforce.tables import Tables


def rule_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the mapping sheets into the rule records used by an audit."""
    return sheets.rule_records(Tables(spark, data_dir)["column_mapping"])


def mapping_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the mappings and return all errors."""
    return sheets.mapping_problems(Tables(spark, data_dir)["column_mapping"])


def column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: mapped columns missing from an export, and exported columns with no mapping."""
    tables = Tables(spark, data_dir)
    return catalogue.column_coverage(
        control_sheets(tables), header_cells(tables["local_file"])
    )


def connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each live dataset's connection, or report why it cannot be resolved."""
    return catalogue.resolve_connections(control_sheets(Tables(spark, data_dir)))


def publishing_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test point that each dataset would publish to, with the number of matching candidates."""
    return catalogue.match_test_points(control_sheets(Tables(spark, data_dir)))
