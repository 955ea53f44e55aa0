"""Cluster mismatched cells by change pattern to discover unclassified load defects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    col,
    collect_list,
    count,
    length,
    levenshtein,
    lit,
    lower,
    min_by,
    mode,
    posexplode,
    regexp_count,
    regexp_substr,
    sort_array,
    struct,
    xxhash64,
)

from tieout.functions.status import all_matching_labels
from tieout.functions.text import null_to_empty, strip
from tieout.learning.models import cluster_patterns, indicator
from tieout.operators.differences import classify_mismatch
from tieout.operators.joins import join_null_safe
from tieout.storage.scratch import materialise

MAX_FAMILIES = 16
MAX_TYPO_DISTANCE = 2


def detect_alterations(expected: Column, actual: Column) -> dict[str, Column]:
    """Return named boolean features describing how ``actual`` differs from ``expected``, regardless of cause."""
    old = null_to_empty(expected)
    new = null_to_empty(actual)

    def match_count_delta(pattern: str) -> Column:
        return regexp_count(new, lit(pattern)) - regexp_count(old, lit(pattern))

    def has_same_match(pattern: str) -> Column:
        return regexp_substr(old, lit(pattern)) == regexp_substr(new, lit(pattern))

    return {
        "was_empty": old == "",
        "now_empty": new == "",
        "shorter": length(new) < length(old),
        "longer": length(new) > length(old),
        "only_the_end_differs": (old != "")
        & (new != "")
        & (old.startswith(new) | new.startswith(old)),
        "only_padding_differs": (old != new) & (strip(old) == strip(new)),
        "only_case_differs": (old != new) & (lower(old) == lower(new)),
        "few_edits": levenshtein(old, new, MAX_TYPO_DISTANCE) > 0,
        "same_first_word": has_same_match(r"\A\p{L}+"),
        "same_last_word": has_same_match(r"(?<!\p{L})\p{L}++\z"),
        "more_capitals": match_count_delta(r"\p{Lu}") > 0,
        "fewer_capitals": match_count_delta(r"\p{Lu}") < 0,
        "more_non_ascii": match_count_delta(r"\P{ASCII}") > 0,
        "fewer_non_ascii": match_count_delta(r"\P{ASCII}") < 0,
        "more_combining_marks": match_count_delta(r"\p{M}") > 0,
        "more_punctuation": match_count_delta(r"[\p{P}\p{S}]") > 0,
    }


def defect_families(
    mismatches_df: DataFrame, families: int = MAX_FAMILIES
) -> DataFrame:
    """Cluster the output of ``find_mismatched_cells`` into one row per defect family, numbered by descending size.

    ``traits`` lists the features present in most of a family's cells, and ``unexplained_share`` is the fraction
    that ``classify_mismatch`` labels ``other``. A large family with a high share is a defect worth investigating.
    """
    expected = col("expected")
    actual = col("actual")
    features = detect_alterations(expected, actual)
    features_df = mismatches_df.select(
        "column_name",
        struct(
            expected.alias("example_expected"), actual.alias("example_actual")
        ).alias("cell"),
        indicator(classify_mismatch(expected, actual) == "other").alias("unexplained"),
        array([indicator(feature) for feature in features.values()]).alias("pattern"),
    )
    features_df = materialise(features_df, "cells")
    majority_conditions = {
        name: avg(col("pattern")[index]) > 0.5 for index, name in enumerate(features)
    }
    summaries_df = (
        join_null_safe(
            features_df, cluster_patterns(features_df, families), ["pattern"]
        )
        .groupBy("cluster")
        .agg(
            count("*").alias("cells"),
            array_join(all_matching_labels(majority_conditions), ",").alias("traits"),
            mode("column_name", deterministic=True).alias("main_column"),
            avg("unexplained").alias("unexplained_share"),
            min_by("cell", struct(xxhash64("cell"), "cell")).alias("example"),
        )
        .select("cells", "traits", "main_column", "unexplained_share", "example.*")
    )
    sorted_df = summaries_df.agg(
        sort_array(collect_list(struct("*")), asc=False).alias("families")
    )
    ranked_df = sorted_df.select(posexplode("families").alias("index", "summary"))
    return ranked_df.select((col("index") + 1).alias("family"), "summary.*")
