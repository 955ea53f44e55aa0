"""Null-safe comparisons with tolerances. Two nulls match, and a null never matches a non-null value."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, datediff, lit, sort_array

Tolerance = Callable[[Column, Column], Column]


def within(abs_tol: float | Decimal) -> Tolerance:
    """Match numbers that differ by at most ``abs_tol``. Pass a ``Decimal`` to compare decimals exactly."""
    return _or_null_safe_equal(lambda left, right: F.abs(left - right) <= lit(abs_tol))


def within_days(days: int) -> Tolerance:
    """Match dates at most ``days`` apart, for example to allow for time zone shifts."""
    return _or_null_safe_equal(lambda left, right: F.abs(datediff(left, right)) <= days)


def equal_ignoring_order() -> Tolerance:
    """Match arrays that have the same elements with the same counts, in any order."""
    return _or_null_safe_equal(
        lambda left, right: sort_array(left) == sort_array(right)
    )


def _or_null_safe_equal(predicate: Tolerance) -> Tolerance:
    return lambda left, right: left.eqNullSafe(right) | coalesce(
        predicate(left, right), lit(False)
    )
