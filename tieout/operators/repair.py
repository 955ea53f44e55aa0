"""Compute the inserts and updates needed for a destination to pass its audit."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tieout.errors import AuditError
from tieout.functions.status import first_matching_label
from tieout.operators.compare import Sides
from tieout.operators.joins import join_null_safe
from tieout.operators.ranking import top_n_per_key
from tieout.storage.scratch import materialise, store

INSERT = "insert"
UPDATE = "update"


def deduplicate_origin_by_key(sides: Sides, row_id: str) -> DataFrame:
    """Return the origin row with the lowest ``row_id`` for each non-null key."""
    non_null_df = sides.expected.dropna(subset=list(sides.keys))
    return top_n_per_key(non_null_df, sides.keys, [row_id], 1, "_rank").drop("_rank")


def change_set(sides: Sides, row_id: str) -> DataFrame:
    """Return one ``action`` per missing or mismatched destination key, with the deduplicated origin values.

    No deletes are generated, since extra rows do not fail an audit.
    """
    keys = list(sides.keys)
    origin_df = deduplicate_origin_by_key(sides, row_id)
    actual_content = sides.content(sides.actual)
    # All rows for a key match the origin if and only if their minimum and maximum both do.
    min_max_df = sides.actual.groupBy(keys).agg(
        F.min(actual_content).alias("_lowest"), F.max(actual_content).alias("_highest")
    )
    min_content = col("_lowest")
    max_content = col("_highest")
    is_mismatch = (min_content != max_content) | (
        min_content != sides.content(origin_df)
    )
    action = first_matching_label({INSERT: min_content.isNull(), UPDATE: is_mismatch})
    actions_df = origin_df.join(min_max_df, keys, "left").select(
        *keys, row_id, action.alias("action"), *sides.values
    )
    return actions_df.filter(col("action").isNotNull())


def apply_change_set(sides: Sides, changes_df: DataFrame) -> DataFrame:
    """Return the destination with ``changes_df`` upserted. Other columns are preserved, and null in inserted rows."""
    action = col("action")
    updates_df = changes_df.filter(action == UPDATE).select(
        *sides.keys, struct(*sides.values).alias("_new")
    )
    new_values = col("_new")
    updated_df = join_null_safe(sides.actual, updates_df, sides.keys).withColumns(
        {
            name: when(new_values.isNull(), col(name)).otherwise(new_values[name])
            for name in sides.values
        }
    )
    inserts_df = changes_df.filter(action == INSERT).select(*sides.keys, *sides.values)
    return updated_df.drop("_new").unionByName(inserts_df, allowMissingColumns=True)


def dry_run_repair(sides: Sides, row_id: str, output_dir: str) -> DataFrame:
    """Write the change set and a repaired copy of the destination, then verify the copy needs no further changes."""
    sides = replace(sides, expected=materialise(sides.expected, "origin"))
    changes_df = store(change_set(sides, row_id), f"{output_dir}/change_set")
    repaired_df = store(
        apply_change_set(sides, changes_df), f"{output_dir}/repaired_copy"
    )
    if remaining_count := change_set(
        replace(sides, actual=repaired_df), row_id
    ).count():
        raise AuditError(
            f"{remaining_count:,} keys still need repair after the change set in {output_dir}"
        )
    return changes_df
