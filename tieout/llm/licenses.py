"""Detect license names and notices in text by diagonal voting, using built-in Spark functions.

Each word n-gram is hashed and joined to its positions in the templates. A hit votes for a diagonal: its position
in the text minus its position in the template. A verbatim copy puts all its votes on one diagonal, and each
inserted or deleted word shifts later hits to an adjacent one, so nearby diagonals are merged into bands.
The hits in each band are then chained in order and scored against the template. Only hits are shuffled.

Each text is tokenized once, for both its word count and its hits. A prefix filter drops n-grams that cannot
match any template before the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_remove,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    explode_outer,
    flatten,
    greatest,
    lag,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from tieout.functions.text import null_to_empty
from tieout.llm.columns import ascii_lower
from tieout.llm.license_templates import TEMPLATES, LicenseTemplate
from tieout.operators.joins import BROADCAST_ROWS, join_null_safe
from tieout.operators.salting import salted_join
from tieout.storage.scratch import materialise
from tieout.storage.tables import create_small_df

# Words consist of ASCII alphanumerics and any non-ASCII characters. Separators are listed individually because
# Java's regex engine uses a lookup table for single characters but checks ranges sequentially.
SEPARATOR = (
    "["
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]"
)

# A template of up to this many words is treated as a license name and must match exactly.
MAX_NAME_WORDS = 7
NAME_NGRAM_SIZE = 2
NOTICE_NGRAM_SIZE = 4

# If the templates total more characters than this, their index uses a shuffle join instead of a broadcast join.
BROADCAST_CHARACTERS = 1_000_000

# Rows are keyed by id and text hash, since ids may be null or duplicated.
_ROW_KEY_COLUMNS = ["doc_id", "text_hash"]
_TEMPLATE_COLUMNS = ["template", "label", "template_words", "gram_words"]


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    min_score: float = 0.7,
    max_drift: int = 8,
) -> DataFrame:
    """Return ``doc_id, n_words, spans`` for every row, where ``spans`` lists the template matches in text order.

    A span has zero-based ``first_word`` and ``last_word`` positions, the ``template``'s index in ``templates``,
    its ``label``, and a ``score``: the number of words matched in order, divided by the greater of the template
    length and the span length. A notice must reach ``min_score``, and may have up to ``max_drift`` words inserted
    or deleted at any one position. Spans of different templates may overlap.

    Null text has no words and no spans. Rows with null or duplicate ids each get their own result, and other
    columns are ignored. This call reads the texts eagerly and materialises hits and word counts in a scratch table.
    """
    rows = documents.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        null_to_empty("text").alias("text"),
    )
    hits = materialise(_find_ngram_hits(rows, templates), "license-hits")
    is_end_marker = col("template").isNull()
    spans = _filter_bands_by_coverage(
        _group_hits_into_bands(hits.filter(~is_end_marker), max_drift), min_score
    )
    span = struct("first_word", "last_word", "template", "label", "score")
    spans_by_doc = spans.groupBy(_ROW_KEY_COLUMNS).agg(
        sort_array(collect_list(span)).alias("spans")
    )
    word_counts = hits.filter(is_end_marker).select(
        *_ROW_KEY_COLUMNS, col("place").cast("long").alias("n_words")
    )
    return join_null_safe(word_counts, spans_by_doc, _ROW_KEY_COLUMNS).select(
        "doc_id", "n_words", coalesce("spans", array()).alias("spans")
    )


def _words() -> Column:
    return array_remove(split("text", SEPARATOR), "")


def _explode_word_windows(rows: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode ``text`` into one row per word: its position (``place``) and the null-padded window it starts (``run``).

    An all-null window follows the last word as an end marker, so its position equals the word count.
    """
    words = array_append(_words(), lit(None).cast("string"))
    # Use a generator so the split is evaluated once, however often the words are referenced.
    words_df = rows.select(*passthrough_columns, explode(array(words)).alias("words"))
    shifted = [
        F.slice("words", offset + 1, F.size("words")).alias(f"word_{offset}")
        for offset in range(NOTICE_NGRAM_SIZE)
    ]
    return words_df.select(
        *passthrough_columns, posexplode(arrays_zip(*shifted)).alias("place", "run")
    )


def _first_words(count: int) -> list[Column]:
    return [col("run")[f"word_{offset}"] for offset in range(count)]


def _is_end_marker() -> Column:
    return col("run")["word_0"].isNull()


def _ngram() -> Column:
    return F.slice(
        array(*map(ascii_lower, _first_words(NOTICE_NGRAM_SIZE))), 1, col("gram_words")
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    template_rows = [
        (template_id, template.label, template.text)
        for template_id, template in enumerate(templates)
    ]
    word_count = F.size(_words())
    ngram_size = when(word_count > MAX_NAME_WORDS, NOTICE_NGRAM_SIZE).otherwise(
        least(word_count, lit(NAME_NGRAM_SIZE))
    )
    templates_df = create_small_df(
        spark, template_rows, "template int, label string, text string"
    ).withColumns({"template_words": word_count, "gram_words": ngram_size})
    is_full_ngram = col("place") + col("gram_words") <= col("template_words")
    return _explode_word_windows(templates_df, *_TEMPLATE_COLUMNS).filter(
        is_full_ngram & ~_is_end_marker()
    )


def _prefilter_by_prefix(
    windows: DataFrame, index: DataFrame, prefix_length: int
) -> DataFrame:
    """Keep end markers and windows whose first ``prefix_length`` words may match an n-gram prefix in ``index``.

    This cheap prefilter allows a few false positives: ``lower`` case-folds more letters than ``ascii_lower``, and
    prefixes are hashed into a fixed number of buckets so that they can always be broadcast.
    """
    prefix_bucket = pmod(
        xxhash64(*map(lower, _first_words(prefix_length))), lit(BROADCAST_ROWS)
    )
    index_buckets = index.select(prefix_bucket.alias("opening")).distinct()
    joined_df = windows.join(
        broadcast(index_buckets), prefix_bucket == col("opening"), "left"
    )
    return joined_df.filter(col("opening").isNotNull() | _is_end_marker()).drop(
        "opening"
    )


def _find_ngram_hits(
    rows: DataFrame, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Pair each text position (``place``) with every ``template_place`` that has the same n-gram.

    Each input row also yields an end marker, with the text's end position and a null ``template``.
    """
    index = _build_template_index(rows.sparkSession, templates)
    ngram_sizes = sorted(
        row[0] for row in index.select("gram_words").distinct().collect()
    ) or [NAME_NGRAM_SIZE]
    windows = _explode_word_windows(rows, *_ROW_KEY_COLUMNS)
    for prefix_length in range(1, min(ngram_sizes[0], NAME_NGRAM_SIZE) + 1):
        windows = _prefilter_by_prefix(windows, index, prefix_length)
    hashes = {
        size: xxhash64(lit(size), *map(ascii_lower, _first_words(size)))
        for size in ngram_sizes
    }
    index_hash = coalesce(
        *[when(col("gram_words") == size, value) for size, value in hashes.items()]
    )
    index = index.select(
        index_hash.alias("hash"),
        *_TEMPLATE_COLUMNS,
        col("place").alias("template_place"),
        _ngram().alias("gram"),
    )
    ngrams = windows.withColumn(
        "hash", explode_outer(when(~_is_end_marker(), array(*hashes.values())))
    )
    if sum(len(template.text) for template in templates) <= BROADCAST_CHARACTERS:
        joined_df = ngrams.join(broadcast(index), "hash", "left")
    else:
        joined_df = salted_join(ngrams, index, ["hash"], "left")
    return joined_df.filter(_is_end_marker() | (col("gram") == _ngram())).select(
        *_ROW_KEY_COLUMNS, *_TEMPLATE_COLUMNS, "place", "template_place"
    )


def _group_hits_into_bands(hits: DataFrame, max_drift: int) -> DataFrame:
    """Group ``hits`` into bands of nearby diagonals, sorted by text position within each band."""
    diagonal = (col("place") - col("template_place")).alias("diagonal")
    hits_by_diagonal = hits.groupBy(
        *_ROW_KEY_COLUMNS, *_TEMPLATE_COLUMNS, diagonal
    ).agg(collect_set(struct("place", "template_place")).alias("hits"))
    window_spec = Window.partitionBy(*_ROW_KEY_COLUMNS, "template").orderBy("diagonal")
    template_length = col("template_words")
    allowed_drift = when(
        template_length > MAX_NAME_WORDS, least(lit(max_drift), template_length / 2)
    ).otherwise(0)
    is_band_start = col("diagonal") - lag("diagonal").over(window_spec) > allowed_drift
    return (
        hits_by_diagonal.repartition(*_ROW_KEY_COLUMNS)
        .withColumn("opens_band", is_band_start)
        .withColumn("band", count_if("opens_band").over(window_spec))
        .groupBy(*_ROW_KEY_COLUMNS, *_TEMPLATE_COLUMNS, "band")
        .agg(sort_array(flatten(collect_list("hits"))).alias("hits"))
    )


def _filter_bands_by_coverage(bands: DataFrame, min_score: float) -> DataFrame:
    """Chain the hits that advance in both text and template, and keep bands whose chain covers enough of both."""
    ngram_size = col("gram_words")
    template_length = col("template_words")

    def make_chain(hit: Column, matched_words: Column) -> Column:
        return struct(hit.alias("last"), matched_words.alias("matched"))

    def extend_chain(chain: Column, hit: Column) -> Column:
        advance = least(
            ngram_size,
            *[
                hit[field] - chain["last"][field]
                for field in ("place", "template_place")
            ],
        )
        return when(advance > 0, make_chain(hit, chain["matched"] + advance)).otherwise(
            chain
        )

    first_hit = col("hits")[0]
    last_word = col("chain.last.place") + ngram_size - 1
    return (
        bands.withColumn(
            "chain", aggregate("hits", make_chain(first_hit, ngram_size), extend_chain)
        )
        .withColumns(
            {
                "first_word": first_hit["place"].cast("long"),
                "last_word": last_word.cast("long"),
                "score": col("chain.matched")
                / greatest(template_length, last_word - first_hit["place"] + 1),
            }
        )
        .filter(
            col("score")
            >= when(template_length > MAX_NAME_WORDS, min_score).otherwise(1.0)
        )
    )
