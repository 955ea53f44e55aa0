"""Configure catalogue runs from a project folder of manually maintained files::

catalogue.csv                    one row per dataset
connections.csv                  one row per database; used for live runs
test_points.csv                  one row per test point; used for publishing
<mapping_file>                   one CSV sheet per mapping, at the path given in the catalogue
exports/<file>                   CSV exports for local runs, and all lookup files
queries/<origin or destination>/<file>    SQL queries for live runs
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tieout.errors import AuditError
from tieout.mapping.sheets import OPTIONAL_COLUMNS, REQUIRED_COLUMNS
from tieout.runs.audit import AuditRun
from tieout.runs.catalogue import ControlSheets, Mode, enabled_datasets
from tieout.runs.inputs import CsvInputs, DatabaseInputs, Registry
from tieout.sources.control import read_sheet
from tieout.storage import files
from tieout.storage.tables import create_small_df

# Each spec is a (required, optional) pair of mappings from column name to accepted header aliases.
CATALOGUE_SHEET_SPEC = (
    dict.fromkeys(
        [
            "enabled",
            "dataset_name",
            "origin_query_file",
            "destination_query_file",
            "mapping_file",
        ],
        (),
    ),
    dict.fromkeys(
        [
            "lookup_file",
            "origin_db_key",
            "destination_db_key",
            "origin_split_column",
            "destination_split_column",
        ],
        (),
    ),
)
CONNECTIONS_SHEET_SPEC = (
    {
        "db_key": (),
        "db_type": (),
        "host": (),
        "db_name": ("database",),
        "db_user": ("user",),
        "db_password": ("password",),
    },
    {"port": ()},
)
TEST_POINTS_SHEET_SPEC = ({"point_id": (), "testcase_id": (), "title": ()}, {})

log = logging.getLogger(__name__)


def open_project(
    spark: SparkSession,
    project_dir: str,
    mode: Mode,
    output: str,
    stamp: str | None = None,
    *,
    infer_types: bool = False,
    null_markers: Sequence[str] = (),
) -> AuditRun:
    """Create a run for the project in ``project_dir``, or reopen an earlier run by its ``stamp``."""
    catalogue = _create_sheet_df(
        spark,
        read_sheet(spark, f"{project_dir}/catalogue.csv", *CATALOGUE_SHEET_SPEC),
        *CATALOGUE_SHEET_SPEC,
    )
    registry = _read_optional_sheet(
        spark, f"{project_dir}/connections.csv", *CONNECTIONS_SHEET_SPEC
    )
    test_points = _read_optional_sheet(
        spark, f"{project_dir}/test_points.csv", *TEST_POINTS_SHEET_SPEC
    )
    sheets = ControlSheets(
        catalogue,
        _read_mappings(
            spark,
            project_dir,
            {dataset.mapping_file for dataset in enabled_datasets(catalogue, mode)},
        ),
        registry,
        test_points.withColumn("point_id", col("point_id").try_cast("long")).dropna(
            subset="point_id"
        ),
    )
    inputs = csv_inputs = CsvInputs.in_folder(
        spark,
        f"{project_dir}/exports",
        infer_types=infer_types,
        null_markers=null_markers,
    )
    if mode is Mode.LIVE:
        inputs = DatabaseInputs(
            spark,
            Registry(sheets.registry),
            f"{project_dir}/queries",
            lookups=csv_inputs,
        )
    return AuditRun(sheets, inputs, mode, output, stamp)


def _read_mappings(
    spark: SparkSession, project_dir: str, file_names: set[str | None]
) -> DataFrame:
    """Union the mapping sheets. Unreadable sheets are skipped, so only the datasets that use them fail."""
    rows = []
    for file_name in filter(None, file_names):
        try:
            sheet_rows = read_sheet(
                spark, f"{project_dir}/{file_name}", REQUIRED_COLUMNS, OPTIONAL_COLUMNS
            )
        except AuditError as error:
            log.warning("Cannot read mapping %r: %s", file_name, error)
        else:
            rows += [(*row, file_name) for row in sheet_rows]
    return _create_sheet_df(
        spark, rows, REQUIRED_COLUMNS, OPTIONAL_COLUMNS | {"mapping_file": ()}
    )


def _read_optional_sheet(
    spark: SparkSession, path: str, required: dict, optional: dict
) -> DataFrame:
    rows = (
        read_sheet(spark, path, required, optional) if files.exists(spark, path) else []
    )
    return _create_sheet_df(spark, rows, required, optional)


def _create_sheet_df(
    spark: SparkSession, rows: list[tuple], required: dict, optional: dict
) -> DataFrame:
    return create_small_df(
        spark,
        rows,
        ", ".join(["ord long", *(f"{name} string" for name in required | optional)]),
    )
