"""Line-level text cleaning followed by document-level quality filtering, using built-in functions and no shuffle.

A good article below a navigation menu is kept with the menu removed. A page that is mostly navigation is dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tieout.functions.text import null_to_empty
from tieout.llm.columns import unique_column_name, let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Punctuation that ends or introduces a sentence, symbol sequences not found in prose, and menu item separators.
SENTENCE_PUNCTUATION_PATTERN = r"[.!?:;…。！？؟।]"
NOISE_PATTERN = r"[#*$%&<>~^=@!?]{2,}"
MENU_SEPARATOR_PATTERN = r"[|•·›]"

# One or more characters from SYMBOL_PATTERN, NOISE_PATTERN or MENU_SEPARATOR_PATTERN.
SPECIAL_CHARS_PATTERN = r"[#*$%&<>~^=@!?|•·›]+"

# Lines of up to this many words, such as "No, no!!", are too short for the noise and repetition ratio checks.
SHORT_LINE_WORDS = 3

# Navigation controls that match a whole line, and phrases that identify a short line as boilerplate.
NAVIGATION_PATTERNS = (
    "home",
    "menu",
    "search",
    "sign (in|up|out)",
    "log ?(in|out)",
    "(next|previous)( page| post)?",
    "(read|show|load) more",
    "back to top",
    "skip to( main)? content",
    r"share( this| on \w+)?",
)
BOILERPLATE_PATTERNS = (
    "all rights reserved",
    "privacy policy",
    "terms of (use|service)",
    "cookie (policy|settings)",
    "(uses?|accept( all)?) cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)

LINE_RULES = ("navigation", "boilerplate", "punctuation", "stutter")
METRIC_NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality rules."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    # Maximum fraction of a document's characters that line cleaning may remove.
    max_loss: float = 0.3
    # Maximum number of menu separators, or of noise sequences, per word in a line.
    max_marks_per_word: float = 0.25
    # Maximum word count of a boilerplate line. Longer lines containing a boilerplate phrase are treated as prose.
    longest_notice: int = 25


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id`` and the ``assessment`` fields for every row, including rows with null or duplicate ids.

    Other columns are ignored.
    """
    return documents.select("doc_id", inline(array(assessment("text", rules))))


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass the quality rules, with failing lines removed.

    Null and empty texts are dropped, and duplicates get the same result. If an ``n_chars`` column exists, it is
    recomputed for documents that had lines removed. All other columns are unchanged.
    """
    temp_column = unique_column_name(documents, "assessment")
    result = col(temp_column)
    updates = {"text": result["clean_text"]}
    if "n_chars" in documents.columns:
        length = F.length(result["clean_text"]).cast(
            documents.schema["n_chars"].dataType
        )
        updates["n_chars"] = when(result["loss"] > 0, length).otherwise(col("n_chars"))
    # Use a generator to block predicate pushdown, which would duplicate the whole assessment expression.
    assessed_df = documents.withColumn(
        temp_column, explode(array(assessment("text", rules)))
    )
    return assessed_df.filter(result["kept"]).withColumns(updates).drop(temp_column)


def assessment(text: Column | str, rules: QualityRules = QualityRules()) -> Column:
    """Return a struct with metrics for the original text, line removal statistics and the filter decision.

    - ``n_words``, ``word_chars`` and ``n_symbols`` are simple counts. ``n_dup_lines`` counts non-blank lines
      that duplicate an earlier one, and ``n_repeat_words`` counts the words covered by a repeated n-gram.
    - ``base_failed`` is true if the original text is too short or too repetitive.
    - ``<rule>_lines`` counts the lines each rule removed, ``loss`` is the fraction of characters removed, and
      ``clean_text`` holds the remaining lines, unchanged. Blank lines are always kept.
    - ``kept`` is false if ``base_failed`` is true or ``loss`` exceeds ``rules.max_loss``.

    Null text is treated as empty: its counts are 0 and it is not kept.
    """
    text = null_to_empty(text)

    def build_result(metrics: Column, lines: Column, clean_text: Column) -> Column:
        word_count = metrics["n_words"]
        repeated_count = metrics["n_repeat_words"]
        base_failed = (word_count < rules.min_words) | (
            100 * repeated_count > rules.max_repeat_percent * word_count
        )
        loss = 1 - coalesce(try_divide(F.length(clean_text), F.length(text)), lit(1.0))
        return struct(
            *[metrics[name].alias(name) for name in METRIC_NAMES],
            base_failed.alias("base_failed"),
            (~base_failed & (loss <= rules.max_loss)).alias("kept"),
            *[
                _count_violations(lines, rule).alias(f"{rule}_lines")
                for rule in LINE_RULES
            ],
            loss.alias("loss"),
            clean_text.alias("clean_text"),
        )

    def clean_and_assess(lines: Column) -> Column:
        filtered_text = array_join(
            F.filter(lines, lambda line: line["fault"].isNull())["text"], "\n"
        )
        return let(
            filtered_text,
            lambda clean_text: let(
                _compute_metrics(lines, rules),
                lambda metrics: build_result(metrics, lines, clean_text),
            ),
        )

    return let(
        transform(split(text, "\n"), lambda line: _assess_line(line, rules)),
        clean_and_assess,
    )


def first_failed_line_rule(
    line: Column, rules: QualityRules = QualityRules()
) -> Column:
    """Return the first rule in ``LINE_RULES`` that the line fails, or null if it passes all of them."""
    return _assess_line(line, rules)["fault"]


def _assess_line(line: Column, rules: QualityRules) -> Column:
    """Return a struct of the line's ``text``, ``words``, ``symbols`` count and first failed rule (``fault``)."""

    def apply_line_rules(words: Column, special_chars: Column) -> Column:
        word_count = size(words)

        def exceeds_symbol_ratio(pattern: str) -> Column:
            return (
                regexp_count(special_chars, lit(pattern))
                > rules.max_marks_per_word * word_count
            )

        def is_short_and_matches(pattern: str) -> Column:
            return (word_count <= rules.longest_notice) & line.rlike(f"(?i){pattern}")

        consecutive_repeats = size(
            F.filter(words, lambda word, i: word == get(words, i - 1))
        )
        failed_rule = (
            when(word_count == 0, None)
            .when(
                exceeds_symbol_ratio(MENU_SEPARATOR_PATTERN)
                | is_short_and_matches(rf"^\W*({'|'.join(NAVIGATION_PATTERNS)})\W*$"),
                "navigation",
            )
            .when(
                is_short_and_matches(rf"\b({'|'.join(BOILERPLATE_PATTERNS)})\b"),
                "boilerplate",
            )
            .when(
                ~line.rlike(SENTENCE_PUNCTUATION_PATTERN)
                | (
                    exceeds_symbol_ratio(NOISE_PATTERN)
                    & (word_count > SHORT_LINE_WORDS)
                ),
                "punctuation",
            )
            .when(
                (2 * consecutive_repeats > word_count)
                & (word_count > SHORT_LINE_WORDS),
                "stutter",
            )
        )
        symbol_count = regexp_count(special_chars, lit(SYMBOL_PATTERN))
        return struct(
            line.alias("text"),
            words.alias("words"),
            symbol_count.alias("symbols"),
            failed_rule.alias("fault"),
        )

    # Extract the special characters in one pass, so each count scans only this much shorter string.
    special_chars = concat_ws(
        " ", regexp_extract_all(line, lit(SPECIAL_CHARS_PATTERN), 0)
    )
    return let(
        regexp_extract_all(line, lit(WORD_PATTERN), 0),
        lambda words: let(special_chars, lambda chars: apply_line_rules(words, chars)),
    )


def _compute_metrics(lines: Column, rules: QualityRules) -> Column:
    def build_metrics(words: Column) -> Column:
        values = [
            size(words),
            F.length(concat_ws("", words)),
            _array_sum(lines["symbols"]),
            let(
                F.filter(lines, lambda line: size(line["words"]) > 0)["text"],
                _count_duplicates,
            ),
            _count_repeated_words(words, rules.repeat_window),
        ]
        return struct(
            *[
                value.cast("long").alias(name)
                for name, value in zip(METRIC_NAMES, values, strict=True)
            ]
        )

    return let(flatten(lines["words"]), build_metrics)


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by an n-gram of ``ngram_size`` words that occurs more than once.

    Most texts have no repeated n-gram, which a cheap hash check detects. N-gram strings are built and sorted only
    for the remaining texts.
    """
    all_starts = sequence(lit(0), size(words) - ngram_size)

    def get_ngram(values: Column, start: Column) -> list[Column]:
        return [get(values, start + offset) for offset in range(ngram_size)]

    def hash_ngrams(word_hashes: Column) -> Column:
        return transform(
            all_starts, lambda start: xxhash64(*get_ngram(word_hashes, start))
        )

    def build_ngram_entry(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(words, start)).alias("window"),
            start.alias("start"),
        )

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_ngrams, i - 1)["window"], get(sorted_ngrams, i + 1)["window"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        covered_lengths = transform(
            starts, lambda start, i: least(get(starts, i + 1) - start, lit(ngram_size))
        )
        return _array_sum(covered_lengths)

    may_repeat = (size(words) > ngram_size) & (
        let(let(transform(words, _hash), hash_ngrams), _count_duplicates) > 0
    )
    sorted_ngrams = sort_array(transform(all_starts, build_ngram_entry))
    return when(
        may_repeat, let(let(sorted_ngrams, find_repeated_starts), count_covered_words)
    ).otherwise(0)


def _hash(word: Column) -> Column:
    return xxhash64(word)


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda acc, x: acc + x)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_violations(lines: Column, rule: str) -> Column:
    return size(F.filter(lines, lambda line: line["fault"] == rule))
