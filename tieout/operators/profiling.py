"""Data profiling to help write mappings and detect load errors without a row-level comparison."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_get,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    get,
    greatest,
    grouping,
    least,
    length,
    lit,
    posexplode,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tieout.errors import SchemaError
from tieout.functions.canonical import column_to_string, unpivot_as_strings
from tieout.functions.rules import bool_to_int, fold_case, strip_prefix
from tieout.functions.status import any_of
from tieout.functions.text import strip
from tieout.mapping.spec import Rule
from tieout.operators.joins import join_null_safe
from tieout.storage.tables import create_small_df

# The rules that can be tried without parameters, in order of preference.
CANDIDATE_RULES = (Rule.DIRECT, Rule.BOOL_TO_INT, Rule.STRIP_PREFIX)

# Each column uses one bit of a bitmask stored as a long.
MAX_SUGGESTION_COLUMNS = 63


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column in one pass: null, blank and distinct counts, maximum length and most frequent value."""
    value, frequency = col("value"), col("count")
    unpivoted_df = df.select(unpivot_as_strings(df, df.columns))
    frequency_sort_key = when(value.isNotNull(), struct(-frequency, value))
    profiles_df = (
        unpivoted_df.groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(value.isNull(), frequency)).alias("null_rows"),
            F.sum(when(strip(value) == "", frequency)).alias("blank_rows"),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            F.min(frequency_sort_key)["value"].alias("top_value"),
            F.max(when(value.isNotNull(), frequency)).alias("top_rows"),
        )
    )
    all_columns_df = create_small_df(
        df.sparkSession, [(name,) for name in df.columns], "column_name string"
    )
    count_cols = ["row_count", "null_rows", "blank_rows", "distinct_values", "top_rows"]
    return all_columns_df.join(profiles_df, "column_name", "left").fillna(0, count_cols)


def profile_flag_values(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct raw value of a flag column with its ``bool_to_int`` result and row count."""
    counts_df = df.groupBy(column_to_string(df, column).alias("raw_value")).agg(
        count("*").alias("row_count")
    )
    return counts_df.select(
        "raw_value", bool_to_int("raw_value").alias("flag"), "row_count"
    )


def profile_candidate_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Measure the uniqueness of each non-empty combination of ``columns``, treating null as a value.

    A row that is unique on one column is unique on every combination containing it. An initial job therefore finds
    the highest-cardinality column, and the combinations containing it (over half of the total) group only the rows
    with duplicate values in that column.
    """
    subsets = [
        subset
        for size in range(len(columns))
        for subset in combinations(columns, size + 1)
    ]
    total_rows, null_counts, cardinalities = df.agg(
        count("*"),
        array(
            [
                count_if(any_of(col(name).isNull() for name in subset))
                for subset in subsets
            ]
        ),
        array([approx_count_distinct(name) for name in columns]),
    ).first()
    most_selective_col = columns[cardinalities.index(max(cardinalities))]
    duplicate_keys_df = (
        df.groupBy(most_selective_col)
        .agg(count("*").alias("_size"))
        .filter(col("_size") > 1)
    )
    # Rebalance to avoid skew: the join sends all rows sharing a placeholder value to one task.
    duplicate_rows_df = join_null_safe(
        df.select(*columns), duplicate_keys_df, [most_selective_col], "left_semi"
    ).hint("rebalance")
    column_bits = {name: 1 << position for position, name in enumerate(columns)}
    groups_df = _find_duplicate_groups(
        duplicate_rows_df,
        [subset for subset in subsets if most_selective_col in subset],
        column_bits,
    )
    if other_subsets := [
        subset for subset in subsets if most_selective_col not in subset
    ]:
        groups_df = groups_df.union(
            _find_duplicate_groups(df, other_subsets, column_bits)
        )
    duplicate_stats_df = groups_df.groupBy("_subset").agg(
        count("*").alias("keys"),
        F.sum("_size").alias("rows"),
        F.max("_size").alias("largest"),
    )
    subset_rows = [
        (sum(column_bits[name] for name in subset), ",".join(subset), null_count)
        for subset, null_count in zip(subsets, null_counts, strict=True)
    ]
    subsets_df = create_small_df(
        df.sparkSession, subset_rows, "_subset long, key_columns string, null_rows long"
    )
    unique_rows = total_rows - zeroifnull("rows")
    return subsets_df.join(duplicate_stats_df, "_subset", "left").select(
        "key_columns",
        (unique_rows + zeroifnull("keys")).alias("distinct_keys"),
        unique_rows.alias("unique_rows"),
        coalesce("largest", lit(min(total_rows, 1))).alias("largest_group"),
        "null_rows",
    )


def suggest_mapping(origin_df: DataFrame, destination_df: DataFrame) -> DataFrame:
    """Compute the distinct-value overlap of every origin and destination column pair under each rule.

    The best match for each origin column is marked ``suggested``. Each value is shuffled once, with a bitmask
    of the columns containing it, rather than once per column pair. Each side may have up to 63 columns.
    """
    if (
        max(len(origin_df.columns), len(destination_df.columns))
        > MAX_SUGGESTION_COLUMNS
    ):
        raise SchemaError(
            f"A mapping can be suggested for at most {MAX_SUGGESTION_COLUMNS} columns a side at a time"
        )
    source_values_df = _apply_candidate_rules(origin_df, fold_case, "sources")
    target_values_df = _apply_candidate_rules(destination_df, strip_prefix, "targets")
    memberships_df = (
        source_values_df.unionByName(target_values_df, allowMissingColumns=True)
        .groupBy("rule_no", "value")
        .agg(*[zeroifnull(bit_or(side)).alias(side) for side in ("sources", "targets")])
        .groupBy("rule_no", "sources", "targets")
        .count()
    )
    zero_count_rows = [(rule_no, 0, 0, 0) for rule_no in range(len(CANDIDATE_RULES))]
    in_source = bit_get("sources", "source_no")
    in_target = bit_get("targets", "target_no")
    overlaps_df = (
        memberships_df.union(
            create_small_df(
                origin_df.sparkSession, zero_count_rows, memberships_df.schema
            )
        )
        .select(
            "*", posexplode(lit(origin_df.columns)).alias("source_no", "source_column")
        )
        .select(
            "*",
            posexplode(lit(destination_df.columns)).alias("target_no", "target_column"),
        )
        .groupBy("source_column", "target_no", "target_column", "rule_no")
        .agg(
            F.sum(col("count") * least(in_source, in_target)).alias("shared_values"),
            F.sum(col("count") * greatest(in_source, in_target)).alias("all_values"),
        )
    )
    rank_window = Window.partitionBy("source_column").orderBy(
        desc("shared_values"), "rule_no", "target_no"
    )
    return overlaps_df.select(
        "source_column",
        "target_column",
        get(lit([rule.value for rule in CANDIDATE_RULES]), "rule_no").alias("rule"),
        "shared_values",
        zeroifnull(try_divide("shared_values", "all_values")).alias("overlap"),
        ((row_number().over(rank_window) == 1) & (col("shared_values") > 0)).alias(
            "suggested"
        ),
    )


def _find_duplicate_groups(
    df: DataFrame, subsets: Sequence[Sequence[str]], column_bits: dict[str, int]
) -> DataFrame:
    """Return each duplicate group's row count (``_size``) and the bitmask of its grouping columns (``_subset``)."""
    columns = [
        name for name in column_bits if any(name in subset for subset in subsets)
    ]
    bitmask = sum(
        when(grouping(name) == 0, column_bits[name]).otherwise(0) for name in columns
    )
    groups_df = df.groupingSets(subsets, *columns).agg(
        bitmask.alias("_subset"), count("*").alias("_size")
    )
    return groups_df.filter(col("_size") > 1).select("_subset", "_size")


def _apply_candidate_rules(
    df: DataFrame, prefix_transform: Callable[[Column], Column], mask_col: str
) -> DataFrame:
    text = col("text")
    string_values = array([column_to_string(df, name) for name in df.columns])
    unpivoted_df = df.select(
        posexplode(string_values).alias("column_no", "text")
    ).filter(text.isNotNull())
    distinct_df = unpivoted_df.groupBy(text).agg(
        bit_or(expr("shiftleft(1L, column_no)")).alias(mask_col)
    )
    rule_results = array(text, bool_to_int(text).cast("string"), prefix_transform(text))
    return distinct_df.select(
        posexplode(rule_results).alias("rule_no", "value"), mask_col
    )
