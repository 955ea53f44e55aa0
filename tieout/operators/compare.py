"""Row-level reconciliation: pair two sides on their keys and give every row a status."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, equal_null, lit, when

from tieout.errors import MappingError, SchemaError
from tieout.functions.canonical import column_to_string
from tieout.functions.digests import fingerprint, compact_fingerprint
from tieout.functions.headers import (
    find_column,
    fold_name,
    named,
    require_distinct_names,
)
from tieout.functions.status import (
    EXTRA,
    MATCH,
    MISMATCH,
    MISSING,
    STATUS_COLUMN,
    all_equal,
    all_of,
    derive_status,
)
from tieout.functions.tolerances import Tolerance
from tieout.mapping.spec import Mapping, Side
from tieout.operators.conform import AUDIT_PREFIX, conform
from tieout.operators.lookup import Lookup
from tieout.operators.salting import materialize_if_shuffled, salted_join, sampled
from tieout.session import concurrently

EXPECTED_SUFFIX = "_expected"
ACTUAL_SUFFIX = "_actual"
HASH_EXPECTED = "_hash" + EXPECTED_SUFFIX
HASH_ACTUAL = "_hash" + ACTUAL_SUFFIX

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Sides:
    """Two mapped tables that both hold the ``keys`` and the compared ``values``.

    ``expected`` is the origin as it should have arrived, and ``actual`` the destination. Any other columns
    are riders: they go along uncompared. An audit that only needs figures should hand this to
    ``operators.counting``, which never builds the pairs.
    """

    expected: DataFrame
    actual: DataFrame
    keys: Sequence[str]
    values: Sequence[str]

    def __post_init__(self):
        if not self.keys:
            raise MappingError("A comparison needs at least one key column")

    def riders(self, side: DataFrame) -> list[str]:
        """The columns of one side that are neither keys nor compared."""
        return [name for name in side.columns if name not in (*self.keys, *self.values)]

    def content(self, rows: DataFrame) -> Column:
        """A short token that is equal for two rows exactly when all their compared values are."""
        return compact_fingerprint(column_to_string(rows, name) for name in self.values)


def map_sides(
    origin: DataFrame,
    destination: DataFrame,
    mapping: Mapping,
    lookup: Lookup | None = None,
    *,
    audit_trail: bool = True,
) -> Sides:
    """Apply a mapping to both raw tables."""
    expected, actual = concurrently(
        origin.sparkSession,
        lambda: conform(origin, mapping, Side.ORIGIN, lookup, audit_trail=audit_trail),
        lambda: conform(destination, mapping, Side.DESTINATION, lookup),
    )
    return Sides(
        expected,
        actual,
        mapping.keys,
        [column.target for column in mapping.columns if not column.is_key],
    )


def align_sides(expected: DataFrame, actual: DataFrame, keys: Sequence[str]) -> Sides:
    """Line up two tables that are already mapped, comparing all of ``expected`` but its audit trail.

    A key column that a side lacks is padded with empty text, with a warning.
    """
    folded_keys = set(map(fold_name, keys))
    others = [name for name in expected.columns if fold_name(name) not in folded_keys]
    values = [name for name in others if not name.startswith(AUDIT_PREFIX)]
    return Sides(
        _pad_keys(expected, keys, others, "expected"),
        _pad_keys(actual, keys, values, "actual"),
        keys,
        values,
    )


def reconcile(
    origin: DataFrame,
    destination: DataFrame,
    mapping: Mapping,
    lookup: Lookup | None = None,
    *,
    audit_trail: bool = True,
    null_keys_match: bool = True,
) -> DataFrame:
    """Map two raw tables and ``compare`` them.

    Hot keys are looked for in samples of the raw tables, so the whole tables meet the lookup only once.
    """
    origin, destination = materialize_if_shuffled(origin, destination)
    keys_only = Mapping(*(column for column in mapping.columns if column.is_key))
    sides, sample = concurrently(
        origin.sparkSession,
        lambda: map_sides(
            origin, destination, mapping, lookup, audit_trail=audit_trail
        ),
        lambda: map_sides(
            sampled(origin), sampled(destination), keys_only, lookup, audit_trail=False
        ),
    )
    classified = classify(
        sides, null_keys_match=null_keys_match, samples=(sample.expected, sample.actual)
    )
    return with_hashes(classified, sides)


def compare(sides: Sides, *, null_keys_match: bool = True) -> DataFrame:
    """One row per pair of rows whose keys are equal as text, and one per row without a partner.

    The columns are: keys, riders such as the audit trail, ``<value>_expected``, ``_hash_expected``,
    ``<value>_actual``, ``_hash_actual`` and ``reconciliation_status``. An absent side's are null.
    Repeated keys give all pairs. Without ``null_keys_match``, a key that holds a null pairs with nothing.
    """
    return with_hashes(classify(sides, null_keys_match=null_keys_match), sides)


def classify(
    sides: Sides, *, null_keys_match: bool = True, samples: Sequence[DataFrame] = ()
) -> DataFrame:
    """The rows of ``compare`` without the hashes. The status comes from the values themselves."""
    require_distinct_names(_get_output_columns(sides), "the reconciled table")
    paired = salted_join(
        _cast_side_to_text(sides, sides.expected, EXPECTED_SUFFIX),
        _cast_side_to_text(sides, sides.actual, ACTUAL_SUFFIX),
        sides.keys,
        "full",
        null_keys_match=null_keys_match,
        samples=samples,
    )
    markers = ["_present" + suffix for suffix in (EXPECTED_SUFFIX, ACTUAL_SUFFIX)]
    in_origin, in_destination = (col(marker).isNotNull() for marker in markers)
    equal = all_equal(
        (named(name + EXPECTED_SUFFIX), named(name + ACTUAL_SUFFIX))
        for name in sides.values
    )
    return paired.withColumn(
        STATUS_COLUMN, derive_status(in_origin, in_destination, equal)
    ).drop(*markers)


def with_hashes(classified: DataFrame, sides: Sides) -> DataFrame:
    """Add each side's row hash. Done last, it costs no shuffle space, and nothing if it is dropped."""

    def row_hash(suffix: str, absent_when: str) -> Column:
        return when(
            col(STATUS_COLUMN) != absent_when,
            fingerprint(named(name + suffix) for name in sides.values),
        )

    hashes = {
        HASH_EXPECTED: row_hash(EXPECTED_SUFFIX, EXTRA),
        HASH_ACTUAL: row_hash(ACTUAL_SUFFIX, MISSING),
    }
    return classified.withColumns(hashes).select(
        *map(named, _get_output_columns(sides))
    )


def pairs(sides: Sides) -> DataFrame:
    """The paired rows only, with ``<value>_expected`` and ``<value>_actual`` in their own types."""
    expected = sides.expected.withColumnsRenamed(
        {name: name + EXPECTED_SUFFIX for name in sides.values}
    )
    actual = sides.actual.withColumnsRenamed(
        {name: name + ACTUAL_SUFFIX for name in sides.values}
    )
    return salted_join(expected, actual, sides.keys, "inner")


def compare_with_tolerance(sides: Sides, tolerances: dict[str, Tolerance]) -> DataFrame:
    """One row per pair with a flag ``<value>_ok`` per value, which is exact unless it has a tolerance."""
    flags = {
        f"{name}_ok": tolerances.get(name, equal_null)(
            named(name + EXPECTED_SUFFIX), named(name + ACTUAL_SUFFIX)
        )
        for name in sides.values
    }
    labels = [*sides.keys, *sides.riders(sides.expected), *sides.riders(sides.actual)]
    flagged = pairs(sides).select(
        *map(named, labels), *[flag.alias(name) for name, flag in flags.items()]
    )
    return flagged.withColumn(
        STATUS_COLUMN, when(all_of(map(named, flags)), MATCH).otherwise(MISMATCH)
    )


def _get_output_columns(sides: Sides) -> list[str]:
    riders = sides.riders(sides.expected) + sides.riders(sides.actual)
    expected, actual = (
        [name + suffix for name in sides.values]
        for suffix in (EXPECTED_SUFFIX, ACTUAL_SUFFIX)
    )
    return [
        *sides.keys,
        *riders,
        *expected,
        HASH_EXPECTED,
        *actual,
        HASH_ACTUAL,
        STATUS_COLUMN,
    ]


def _pad_keys(
    rows: DataFrame, keys: Sequence[str], others: Sequence[str], side: str
) -> DataFrame:
    columns = []
    for name in (*keys, *others):
        found = find_column(rows, fold_name(name))
        if found is None and name not in keys:
            raise SchemaError(f"The {side} side lacks the compared column {name!r}")
        if found is None:
            log.warning(
                "The %s side lacks the key column %r; it is padded with empty text",
                side,
                name,
            )
        columns.append((lit("") if found is None else named(found)).alias(name))
    return rows.select(columns)


def _cast_side_to_text(sides: Sides, rows: DataFrame, suffix: str) -> DataFrame:
    return rows.select(
        *[column_to_string(rows, key).alias(key) for key in sides.keys],
        *map(named, sides.riders(rows)),
        *[column_to_string(rows, name).alias(name + suffix) for name in sides.values],
        lit(True).alias("_present" + suffix),
    )
