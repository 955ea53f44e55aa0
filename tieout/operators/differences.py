"""Find row- and cell-level differences, classify mismatches, and identify columns that mismatch together."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_count,
    bit_get,
    bool_or,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    equal_null,
    explode,
    expr,
    greatest,
    inline,
    lit,
    lower,
    octet_length,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tieout.functions.canonical import column_to_string
from tieout.functions.digests import compact_fingerprint
from tieout.functions.headers import named
from tieout.functions.status import (
    MATCH,
    MISMATCH,
    STATUS_COLUMN,
    all_matching_labels,
    first_matching_label,
)
from tieout.functions.text import normalize_nfc, null_to_empty, strip
from tieout.operators.compare import (
    ACTUAL_SUFFIX,
    EXPECTED_SUFFIX,
    Sides,
    classify,
    pairs,
)
from tieout.operators.counting import count_by_key
from tieout.operators.joins import join_null_safe
from tieout.storage.scratch import materialise

# Broadcast size limit for ``find_discrepancies``, and memory overhead per key value beyond its string bytes.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
KEY_OVERHEAD_BYTES = 64

HASH_BITS = 64


def find_discrepancies(
    sides: Sides, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return mismatched, missing and extra rows, without hashes. Intended for wide tables that mostly match.

    A first pass shuffles only keys and digests to find the keys with discrepancies. If those keys are small
    enough to broadcast, all other rows are filtered out on read; otherwise the full tables are compared.
    Hot keys with many matching pairs use a join that produces only the mismatched pairs.
    """
    sides = _with_text_values(sides)
    key_cols = [named(key) for key in sides.keys]
    diff_keys_df = count_by_key(sides).filter(
        greatest("mismatches", "missing", "extra") > 0
    )
    is_hot_key = col("matches") > HASH_BITS * (col("origin_rows") + col("dest_rows"))
    diff_keys_df = materialise(
        diff_keys_df.select(*key_cols, is_hot_key.alias("_is_wasteful")), "faulty-keys"
    )
    key_bytes = octet_length(concat_ws("", *key_cols)) + KEY_OVERHEAD_BYTES * len(
        key_cols
    )
    estimated_bytes, has_hot_keys = diff_keys_df.agg(
        zeroifnull(F.sum(key_bytes)), bool_or("_is_wasteful")
    ).first()
    if estimated_bytes <= max_broadcast_bytes:
        sides = _filter_by_keys(
            sides, broadcast(diff_keys_df.select(key_cols)), "left_semi"
        )
    if not has_hot_keys:
        return classify(sides).filter(col(STATUS_COLUMN) != MATCH)
    hot_keys_df = diff_keys_df.filter("_is_wasteful").select(key_cols)
    regular_sides, skewed_sides = (
        _filter_by_keys(sides, hot_keys_df, how) for how in ("left_anti", "left_semi")
    )
    return (
        classify(regular_sides)
        .filter(col(STATUS_COLUMN) != MATCH)
        .unionByName(_join_mismatched_pairs(skewed_sides))
    )


def find_mismatched_cells(sides: Sides) -> DataFrame:
    """Return one row per mismatched cell: passthrough columns, keys, ``column_name``, ``expected`` and ``actual``."""
    column_pairs = {
        name: (named(name + EXPECTED_SUFFIX), named(name + ACTUAL_SUFFIX))
        for name in sides.values
    }
    cell_structs = [
        struct(
            lit(name).alias("column_name"),
            expected.alias("expected"),
            actual.alias("actual"),
        )
        for name, (expected, actual) in column_pairs.items()
    ]
    id_cols = [*sides.riders(sides.expected), *sides.keys, *sides.riders(sides.actual)]
    return (
        find_discrepancies(sides)
        .filter(col(STATUS_COLUMN) == MISMATCH)
        .select(*map(named, id_cols), inline(array(cell_structs)))
        .filter(~equal_null("expected", "actual"))
    )


def classify_mismatch(expected: Column, actual: Column) -> Column:
    """Return the most likely cause of a mismatch between the ``expected`` and ``actual`` strings."""
    return first_matching_label(
        {
            "null_vs_empty": null_to_empty(expected) == null_to_empty(actual),
            "lost": actual.isNull(),
            "added": expected.isNull(),
            "white_space": strip(expected) == strip(actual),
            "letter_case": lower(strip(expected)) == lower(strip(actual)),
            "unicode_form": normalize_nfc(expected) == normalize_nfc(actual),
            "truncated": expected.startswith(actual),
        },
        "other",
    )


def find_mismatch_patterns(sides: Sides, row_id: str) -> DataFrame:
    """Return ``pairs``, ``origin_rows``, ``example`` and ``share`` for each combination of mismatched columns.

    ``row_id`` identifies origin rows. Work per origin row is bounded even with duplicate keys:
    rows are joined directly only when that is cheaper than counting by column subsets.
    """
    sides = _with_text_values(sides)
    key_cols = [named(key) for key in sides.keys]
    subset_cost_per_row = 3.0 ** len(sides.values)
    hot_keys_df = (
        sides.actual.groupBy(key_cols)
        .count()
        .filter(col("count") > subset_cost_per_row)
    )
    hot_keys_df = materialise(hot_keys_df.select(key_cols), "crowded-keys")

    if hot_keys_df.isEmpty():
        counts_df = _count_patterns_by_join(sides, row_id)
    else:
        regular_sides, skewed_sides = (
            _filter_by_keys(sides, hot_keys_df, how)
            for how in ("left_anti", "left_semi")
        )
        counts_df = _count_patterns_by_join(regular_sides, row_id).unionByName(
            _count_patterns_by_subsets(skewed_sides, row_id)
        )

    mismatched_names = all_matching_labels(
        {name: _has_bit("differing", bit) for bit, name in enumerate(sides.values)}
    )
    patterns_df = (
        counts_df.filter((col("differing") != 0) & (col("pairs") > 0))
        .groupBy("differing")
        .agg(
            F.sum("pairs").alias("pairs"),
            count_distinct("row_id").alias("origin_rows"),
            F.min("row_id").alias("example"),
        )
        .select(
            array_join(mismatched_names, ",").alias("pattern"),
            "pairs",
            "origin_rows",
            "example",
        )
    )
    # The collected list is bounded: at most one row per subset of the compared columns.
    collected_df = patterns_df.agg(
        collect_list(struct("*")).alias("patterns"), F.sum("pairs").alias("all_pairs")
    )
    exploded_df = collected_df.select(inline("patterns"), "all_pairs")
    return exploded_df.withColumn("share", col("pairs") / col("all_pairs")).drop(
        "all_pairs"
    )


def _join_mismatched_pairs(sides: Sides) -> DataFrame:
    """Join only rows with equal keys and different content hashes.

    Unequal hashes have exactly one highest differing bit, so joining on that bit (flipped on one side)
    and all higher bits produces each mismatched pair once.
    """

    def explode_hash_prefixes(df: DataFrame, xor_mask: int) -> DataFrame:
        hashed_df = df.withColumn("_prefix", xxhash64(sides.content(df)))
        exploded_df = hashed_df.withColumn(
            "_bit", explode(sequence(lit(0), lit(HASH_BITS - 1)))
        )
        return exploded_df.withColumn(
            "_prefix", expr("shiftrightunsigned(_prefix, _bit)").bitwiseXOR(xor_mask)
        )

    exploded_sides = Sides(
        explode_hash_prefixes(sides.expected, 0),
        explode_hash_prefixes(sides.actual, 1),
        [*sides.keys, "_bit", "_prefix"],
        sides.values,
    )
    return (
        pairs(exploded_sides)
        .drop("_bit", "_prefix")
        .withColumn(STATUS_COLUMN, lit(MISMATCH))
    )


def _count_patterns_by_join(sides: Sides, row_id: str) -> DataFrame:
    actual_df = sides.actual.withColumnsRenamed(
        {name: name + ACTUAL_SUFFIX for name in sides.values}
    )
    mismatch_mask = sum(
        when(named(name).eqNullSafe(named(name + ACTUAL_SUFFIX)), 0).otherwise(1 << bit)
        for bit, name in enumerate(sides.values)
    )
    return join_null_safe(sides.expected, actual_df, sides.keys, "inner").select(
        named(row_id).alias("row_id"),
        mismatch_mask.alias("differing"),
        lit(1).alias("pairs"),
    )


def _count_patterns_by_subsets(sides: Sides, row_id: str) -> DataFrame:
    """Count the destination rows that match on at least each column subset, then apply inclusion-exclusion."""
    full_mask = lit((1 << len(sides.values)) - 1)
    subset_mask = col("_at_least")
    exact_mask = col("_exactly")

    def explode_column_subsets(df: DataFrame) -> DataFrame:
        masked_values = (
            when(_has_bit("_at_least", bit), named(name))
            for bit, name in enumerate(sides.values)
        )
        subsets_df = df.withColumn("_at_least", explode(sequence(lit(0), full_mask)))
        return subsets_df.withColumn("_chosen", compact_fingerprint(masked_values))

    join_keys = [*sides.keys, "_at_least", "_chosen"]
    dest_counts_df = (
        explode_column_subsets(sides.actual)
        .groupBy(*map(named, join_keys))
        .agg(count("*").alias("_partners"))
    )
    sign = 1 - 2 * (bit_count(subset_mask.bitwiseXOR(exact_mask)) % 2)
    return (
        join_null_safe(
            explode_column_subsets(sides.expected), dest_counts_df, join_keys, "inner"
        )
        .withColumn("_exactly", explode(sequence(lit(0), subset_mask)))
        .filter(exact_mask.bitwiseAND(subset_mask) == exact_mask)
        .groupBy(
            named(row_id).alias("row_id"),
            full_mask.bitwiseXOR(exact_mask).alias("differing"),
        )
        .agg(F.sum(sign * col("_partners")).alias("pairs"))
    )


def _has_bit(mask_col: str, bit: int) -> Column:
    return bit_get(mask_col, lit(bit)) == 1


def _filter_by_keys(sides: Sides, keys_df: DataFrame, how: str) -> Sides:
    expected_df, actual_df = (
        join_null_safe(df, keys_df, sides.keys, how)
        for df in (sides.expected, sides.actual)
    )
    return replace(sides, expected=expected_df, actual=actual_df)


def _with_text_values(sides: Sides) -> Sides:
    expected_df, actual_df = (
        df.withColumns(
            {name: column_to_string(df, name) for name in (*sides.keys, *sides.values)}
        )
        for df in (sides.expected, sides.actual)
    )
    return replace(sides, expected=expected_df, actual=actual_df)
