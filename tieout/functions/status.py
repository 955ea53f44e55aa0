"""The four row-level reconciliation statuses and the pass/fail outcome derived from their counts."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    call_function,
    col,
    equal_null,
    lit,
    when,
)

STATUS_COLUMN = "reconciliation_status"

MATCH = "MATCH"
MISMATCH = "MISMATCH"
MISSING = "MISSING_IN_DEST"
EXTRA = "EXTRA_IN_DEST"

# Maps each status to its scorecard count column, in reporting order.
COUNT_COLUMN_BY_STATUS = {
    MATCH: "matches",
    MISMATCH: "mismatches",
    MISSING: "missing",
    EXTRA: "extra",
}
STATUSES = tuple(COUNT_COLUMN_BY_STATUS)
STATUS_COUNT_COLUMNS = tuple(COUNT_COLUMN_BY_STATUS.values())

PASSED = "Passed"
FAILED = "Failed"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Evaluates to true if there are none."""
    return reduce(lambda left, right: left & right, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Evaluates to false if there are none."""
    return reduce(lambda left, right: left | right, conditions, lit(False))


def all_equal(pairs: Iterable[tuple[Column | str, Column | str]]) -> Column:
    """Return whether every column pair is equal under null-safe comparison."""
    return all_of(equal_null(left, right) for left, right in pairs)


def first_matching_label(
    conditions: dict[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none is true."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for label, condition in conditions.items():
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def all_matching_labels(conditions: dict[str, Column]) -> Column:
    """Return an array with the labels of all true conditions."""
    return array_compact(
        array([when(condition, label) for label, condition in conditions.items()])
    )


def derive_status(
    in_origin: Column, in_destination: Column, values_match: Column
) -> Column:
    """Return the reconciliation status of a key, or null if it is absent from both sides."""
    return first_matching_label(
        {
            MATCH: in_origin & in_destination & values_match,
            MISMATCH: in_origin & in_destination,
            MISSING: in_origin,
            EXTRA: in_destination,
        }
    )


def status_sort_key() -> Column:
    """Return a sort key that puts statuses in reporting order."""
    return array_position(lit(list(STATUSES)), col(STATUS_COLUMN))


def outcome(mismatches: Column, missing: Column) -> Column:
    """Return ``PASSED`` if no rows are mismatched or missing, otherwise ``FAILED``.

    Extra rows lower the match rate but never fail a dataset.
    """
    return when((mismatches == 0) & (missing == 0), PASSED).otherwise(FAILED)


def match_percentage(matches: Column, total: Column) -> Column:
    """Return 100 * matches / total, rounded half to even to one decimal place, or 0.0 if there are no rows.

    Uses integer arithmetic because floating-point division cannot distinguish an exact tie from a near tie.
    """
    scaled_matches = matches.cast("decimal(20,0)") * 1000
    quotient = call_function("div", scaled_matches, total)
    twice_remainder = scaled_matches % total * 2
    round_up = (twice_remainder > total) | (
        (twice_remainder == total) & (quotient % 2 == 1)
    )
    return when(total > 0, (quotient + round_up.cast("int")) / 10.0).otherwise(0.0)
