"""Jobs that read and validate inputs: CSV exports, SQL files and the ID lookup table."""

from __future__ import annotations

from collections.abc import Sequence
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tieout.sinks.quarantine import write_with_quarantine
from tieout.sources.csv_files import COMMON_NULL_MARKERS, RAW_RECORD, read_typed_csv
from tieout.sources.csv_records import (
    column_types,
    header_cells,
    laid_out,
    laid_out_path,
    marker_counts,
)
from tieout.sources.sql_files import run_sql_file
from tieout.storage import files
from tieout.storage.scratch import new_scratch_path, create_temp_folder
from tieout.workforce.scope import FULL_MIGRATION_SCOPE
from tieout.workforce.tables import Tables

PAY_RATES_FILE = "q_pay_rates_origin.csv"
PAY_RATES_SCHEMA = "employee_id long, pay_rate decimal(12,2), effective_date date, is_exempt boolean, remark string"
PAY_RATES_PATTERNS = {"employee_id": "[0-9]{1,18}"}

COUNTED_STATUSES = ["active", "inactive"]


def export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's headers as normalized for mapping, flagging name collisions."""
    return header_cells(Tables(spark, data_dir)["local_file"])


def export_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each exported column to detect type mismatches between systems."""
    return column_types(Tables(spark, data_dir)["local_file"])


def null_marker_losses(
    spark: SparkSession,
    data_dir: str,
    null_markers: Sequence[str] = COMMON_NULL_MARKERS,
) -> DataFrame:
    """Find exported columns that lose values when markers such as NA and NULL are parsed as null."""
    return marker_counts(Tables(spark, data_dir)["local_file"], null_markers)


def pay_rates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the manually edited pay rates into a table, quarantining records that fail schema validation."""
    staging_dir = laid_out(
        Tables(spark, data_dir)["local_file"].filter(col("file_name") == PAY_RATES_FILE)
    )
    schema = StructType.fromDDL(PAY_RATES_SCHEMA)
    parsed_df = read_typed_csv(
        spark,
        laid_out_path(staging_dir, PAY_RATES_FILE),
        schema,
        PAY_RATES_PATTERNS,
        crlf=False,
    )
    return write_with_quarantine(
        parsed_df, output or new_scratch_path(spark, "pay-rates")
    ).drop(RAW_RECORD)


def head_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute current headcount per company from a SQL file staged on shared storage like a user-supplied query."""
    tables = Tables(spark, data_dir)
    path = f"{create_temp_folder(spark, 'queries')}/head_count.sql"
    files.write_text(
        spark,
        path,
        (resources.files("tieout.workforce") / "head_count.sql").read_text("utf-8"),
    )
    for name in ("app_user", "org_unit"):
        tables[name].createOrReplaceTempView(name)
    return run_sql_file(
        spark,
        path,
        {"statuses": COUNTED_STATUSES, "created_by": FULL_MIGRATION_SCOPE.created_by},
    )
