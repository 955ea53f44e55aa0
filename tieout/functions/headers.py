"""Normalize and resolve column names with padding, mixed case, dots or zero-width characters."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, translate

from tieout.errors import SchemaError
from tieout.functions.text import strip

# Zero-width space and byte order mark, which spreadsheets leave in headers.
ZERO_WIDTH_CHARS = "\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NO-BREAK SPACE}"


def named(name: str) -> Column:
    """Return a quoted column reference, so dots and backticks in ``name`` are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def clean_name(name: str) -> str:
    """Remove zero-width characters from a name, then trim whitespace."""
    return "".join(char for char in name if char not in ZERO_WIDTH_CHARS).strip()


def fold_name(name: str) -> str:
    """Normalize a column name for case-insensitive matching."""
    return clean_name(name).lower()


def clean_header(header: Column | str) -> Column:
    """Apply the same cleanup as ``clean_name`` to header names stored in a column."""
    return strip(translate(header, ZERO_WIDTH_CHARS, ""))


def require_distinct_names(names: Iterable[str], context: str) -> None:
    """Raise ``SchemaError`` if any column names collide after normalization."""
    duplicates = sorted(
        name for name, count in Counter(map(fold_name, names)).items() if count > 1
    )
    if duplicates:
        raise SchemaError(f"Column names collide in {context}: {duplicates}")


def with_clean_headers(df: DataFrame) -> DataFrame:
    """Return ``df`` with cleaned column names, raising ``SchemaError`` if any collide."""
    require_distinct_names(df.columns, "the table")
    return df.toDF(*map(clean_name, df.columns))


def find_column(df: DataFrame, name: str) -> str | None:
    """Return the column name in ``df`` that matches ``name`` after normalization, or ``None``."""
    return next(
        (column for column in df.columns if fold_name(column) == name.strip().lower()),
        None,
    )
