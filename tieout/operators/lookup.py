"""ID translation using a lookup table that may be as large as the data and may contain conflicting entries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from tieout.errors import TranslationError
from tieout.functions.canonical import column_to_string
from tieout.functions.headers import find_column, named, require_distinct_names
from tieout.functions.text import strip_to_null, strip
from tieout.mapping.spec import Dedupe, IdMap
from tieout.operators.joins import join_null_safe, flag_membership
from tieout.session import concurrently
from tieout.storage.scratch import materialise, memoize_per_key

# Maximum number of example values in an unmapped-ID report.
MAX_UNMAPPED_EXAMPLES = 5


class Lookup:
    """A lookup table with an optional ordering column, required by the ``first`` and ``last`` dedupe strategies."""

    def __init__(self, table: DataFrame, order_by: str | None = None):
        if table is None:
            raise TranslationError("An id translation needs a lookup table")
        require_distinct_names(table.columns, "the lookup")
        self.table = table
        self.order_by = order_by
        self._stored = memoize_per_key(
            lambda id_map: materialise(self.translation(id_map), "translation")
        )

    def entries(self, id_map: IdMap) -> DataFrame:
        """Return ``source, result, ord`` for rows with a non-blank source and result, trimming both.

        Without an ordering column, ``ord`` defaults to the result, so ties resolve to the lowest value.
        """
        source = _normalize_id(self.table, self._column(id_map.lookup_column))
        result = strip_to_null(
            column_to_string(self.table, self._column(id_map.return_column))
        )
        sort_key = named(self._column(self.order_by)) if self.order_by else result
        entries_df = self.table.select(
            source.alias("source"), result.alias("result"), sort_key.alias("ord")
        )
        return entries_df.filter(col("source").isNotNull() & col("result").isNotNull())

    def translation(self, id_map: IdMap) -> DataFrame:
        """Return one ``result`` per ``source``. Without a dedupe strategy, run a job to check for conflicts first."""
        entries_df = self.entries(id_map)
        if id_map.dedupe is None:
            return _get_unique_results(entries_df, id_map)
        if id_map.dedupe is Dedupe.MOST_COMMON:
            return apply_dedupe_strategies(count_entries(entries_df)).select(
                "source", col("most_common_result").alias("result")
            )
        if self.order_by is None:
            raise TranslationError(
                f"Dedupe '{id_map.dedupe}' needs a lookup with an order column"
            )
        agg_func = min_by if id_map.dedupe is Dedupe.FIRST else max_by
        return entries_df.groupBy("source").agg(
            agg_func("result", "ord").alias("result")
        )

    def translate(
        self, df: DataFrame, column: str, id_map: IdMap, into: str
    ) -> DataFrame:
        """Add the translation of ``column`` as column ``into``, with null for unmapped values.

        Each translation is materialized on first use. Later joins reuse it, and Spark knows its size
        before planning them: billions of entries deduplicated to a few thousand sites are broadcast, so
        ``df`` is not shuffled.
        """
        translation_df = self._stored(id_map).toDF("_source", into)
        return join_null_safe(
            *_align_source_types(df, column, translation_df), ["_source"]
        ).drop("_source")

    def prepare(self, *id_maps: IdMap) -> None:
        """Materialize several translations concurrently; ``translate`` would materialize them sequentially."""
        concurrently(
            self.table.sparkSession,
            *[partial(self._stored, id_map) for id_map in id_maps],
        )

    def conflicts(self, id_map: IdMap) -> DataFrame:
        """Return the sources with multiple distinct results, and the result each dedupe strategy selects."""
        return apply_dedupe_strategies(count_entries(self.entries(id_map))).filter(
            col("results") > 1
        )

    def unmapped(
        self, df: DataFrame, column: str, id_map: IdMap, order_by: str
    ) -> DataFrame:
        """Return a one-row summary of unmapped values in ``column``, with the first examples by ``order_by``."""
        lookup_keys_df = self.entries(id_map).select(col("source").alias("_source"))
        values_df, lookup_keys_df = _align_source_types(df, column, lookup_keys_df)
        counts_df = values_df.groupBy("_source").agg(
            count("*").alias("uses"), F.min(named(order_by)).alias("first")
        )
        counts_df = flag_membership(counts_df, lookup_keys_df, "mapped")
        is_unmapped = ~col("mapped") & col("_source").isNotNull()
        summary_df = counts_df.agg(
            F.sum("uses").alias("input_rows"),
            F.sum(when(~col("mapped"), col("uses"))).alias("unmapped_rows"),
            count_if(is_unmapped).alias("unmapped_values"),
        )
        examples_df = (
            counts_df.filter(is_unmapped)
            .orderBy("first", "_source")
            .limit(MAX_UNMAPPED_EXAMPLES)
            .select(
                struct("first", col("_source").cast("string").alias("value")).alias(
                    "example"
                )
            )
        )
        return summary_df.unionByName(examples_df, allowMissingColumns=True).agg(
            *[zeroifnull(F.max(name)).alias(name) for name in summary_df.columns],
            sort_array(collect_list("example"))["value"].alias("first_values"),
        )

    def first_unmapped(
        self, df: DataFrame, column: str, id_map: IdMap, order_by: str
    ) -> list[str]:
        """Return the first few distinct, trimmed values of ``column`` that ``translate`` cannot map."""
        values_df = df.select(
            named(column).alias("value"), named(order_by).alias("place")
        ).dropna(subset="value")
        mapped_df = (
            self._stored(id_map)
            .dropna(subset="result")
            .select(col("source").alias("_source"))
        )
        unmapped_df = join_null_safe(
            *_align_source_types(values_df, "value", mapped_df),
            ["_source"],
            "left_anti",
        )
        first_seen_df = unmapped_df.groupBy(
            strip(column_to_string(values_df, "value"))
        ).agg(F.min("place").alias("first"))
        return [
            row[0]
            for row in first_seen_df.orderBy("first")
            .limit(MAX_UNMAPPED_EXAMPLES)
            .collect()
        ]

    def _column(self, name: str) -> str:
        resolved_name = find_column(self.table, name)
        if resolved_name is None:
            raise TranslationError(f"The lookup has no column {name!r}")
        return resolved_name


def count_entries(entries_df: DataFrame) -> DataFrame:
    """Count entries per source and result. The output is mergeable and stays small even for hot keys."""
    return entries_df.groupBy("source", "result").agg(
        count("*").alias("entries"),
        F.min("ord").alias("first_ord"),
        F.max("ord").alias("last_ord"),
    )


def merge_tallies(tallies: DataFrame) -> DataFrame:
    """Merge partial ``count_entries`` results from several parts of a lookup table."""
    return tallies.groupBy("source", "result").agg(
        F.sum("entries").alias("entries"),
        F.min("first_ord").alias("first_ord"),
        F.max("last_ord").alias("last_ord"),
    )


def apply_dedupe_strategies(tallies: DataFrame) -> DataFrame:
    """Return each source's result under every dedupe strategy. Frequency ties resolve to the earliest result."""
    return tallies.groupBy("source").agg(
        F.sum("entries").alias("entries"),
        count("*").alias("results"),
        min_by("result", "first_ord").alias("first_result"),
        max_by("result", "last_ord").alias("last_result"),
        min_by("result", struct(-col("entries"), "first_ord")).alias(
            "most_common_result"
        ),
    )


def _normalize_id(df: DataFrame, column: str) -> Column:
    """Normalize an ID to a trimmed string. Integers are cast to long instead, since equality is the same either way."""
    if isinstance(df.schema[column].dataType, IntegralType):
        return named(column).cast("long")
    return strip_to_null(column_to_string(df, column))


def _align_source_types(
    df: DataFrame, column: str, lookup_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return both DataFrames with a common ``_source`` type. Spark's implicit cast would match 1 with '01'."""
    df = df.withColumn("_source", _normalize_id(df, column))
    if df.schema["_source"].dataType == lookup_df.schema["_source"].dataType:
        return df, lookup_df
    source_str = col("_source").cast("string")
    return df.withColumn("_source", source_str), lookup_df.withColumn(
        "_source", source_str
    )


def _get_unique_results(entries_df: DataFrame, id_map: IdMap) -> DataFrame:
    distinct_df = entries_df.select("source", "result").distinct()
    if (
        conflict := distinct_df.groupBy("source")
        .count()
        .filter(col("count") > 1)
        .first()
    ):
        raise TranslationError(
            f"The lookup gives {id_map.lookup_column} {conflict.source!r} several values of "
            f"{id_map.return_column}; set dedupe to one of {', '.join(Dedupe)}"
        )
    return distinct_df
