"""Go-live sign-off for each company."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, sort_array, when

from tieout.functions.status import outcome
from tieout.operators.conform import AUDIT_PREFIX
from tieout.operators.counting import count_by_row
from tieout.operators.scoring import sum_counts
from tieout.operators.stacking import union_with_label
from tieout.session import concurrently
from tieout.workforce.datasets import DATASETS, MigratedDataset
from tieout.workforce.origin import get_unit_companies
from tieout.workforce.tables import COMPANY_ID_MAP, SITE_ID_MAP, Tables

COMPANY_COLUMN = "origin_group_id"


def compute_company_signoff(tables: Tables) -> DataFrame:
    """Return each origin company's audit outcome across all datasets, listing failed ones in ``blocking_datasets``.

    Extra destination rows are ignored because they have no origin company and never fail an audit.
    """
    count_dfs = concurrently(
        tables.spark,
        *[partial(_count_by_company, tables, dataset) for dataset in DATASETS],
    )
    dataset_counts_df = union_with_label(
        {dataset.name: df for dataset, df in zip(DATASETS, count_dfs)}, "dataset"
    )
    is_blocking = col("mismatches") + col("missing") > 0
    return dataset_counts_df.groupBy(COMPANY_COLUMN).agg(
        outcome(F.sum("mismatches"), F.sum("missing")).alias("outcome"),
        *[F.sum(name).alias(name) for name in ("matches", "mismatches", "missing")],
        sort_array(collect_set(when(is_blocking, col("dataset")))).alias(
            "blocking_datasets"
        ),
    )


def _count_by_company(tables: Tables, dataset: MigratedDataset) -> DataFrame:
    """Aggregate audit counts by company, attributing each row via the company or site ID the mapping translates."""
    owner_rule = next(
        rule
        for rule in dataset.mapping.columns
        if rule.idmap in (COMPANY_ID_MAP, SITE_ID_MAP)
    )
    sides = dataset.sides(tables)
    origin_id = col(AUDIT_PREFIX + owner_rule.source).cast("long")
    expected_df = sides.expected.select(
        *sides.keys, *sides.values, origin_id.alias("owner")
    )
    counts_df = sum_counts(
        count_by_row(replace(sides, expected=expected_df)).filter(col("extra") == 0),
        by=["owner"],
    )
    if owner_rule.idmap == COMPANY_ID_MAP:
        return counts_df.withColumnRenamed("owner", COMPANY_COLUMN)
    return counts_df.join(
        get_unit_companies(tables).toDF("owner", COMPANY_COLUMN), "owner", "left"
    ).drop("owner")
