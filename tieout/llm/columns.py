"""Small expression helpers."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, transform, translate


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row.

    Spark inlines plain aliases, even into a lambda, where the value would be recomputed for every element.
    """
    return transform(array(value), func)[0]


def ascii_lower(text: Column | str) -> Column:
    """Lowercase the ASCII letters A to Z, leaving every other character unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
