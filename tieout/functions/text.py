"""String helpers for trimming, null handling, escaping and normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    java_method,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    replace,
    when,
)

# All Unicode whitespace. Spark's built-in trim removes only U+0020.
WHITESPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

# Characters to escape in HTML. The ampersand must come first to avoid double-escaping the other entities.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def strip_to_null(text: Column | str) -> Column:
    """Trim whitespace, returning null if the result is empty."""
    return null_if_empty(strip(text))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text for case-insensitive comparison, returning null if it is blank."""
    return lower(strip_to_null(text))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def replace_literals(text: Column | str, replacements: dict[str, str]) -> Column:
    """Apply literal string replacements in order."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def escape_html(text: Column | str) -> Column:
    """Escape text for use as HTML element content. Null becomes an empty string."""
    return replace_literals(null_to_empty(text), HTML_ENTITIES)


def normalize_nfc(text: Column | str) -> Column:
    """Normalize text to Unicode NFC, treating null as an empty string.

    Spark has no built-in function for this but bundles ICU. ICU is called via reflection, so ASCII text skips the call.
    """
    text = null_to_empty(text)
    normalized = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False)
    )
    return when(octet_length(text) == length(text), text).otherwise(normalized)
