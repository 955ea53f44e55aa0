"""Hash-based fingerprints for comparing rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, octet_length, sha2, when

from tieout.functions.text import replace_literals

# Row serialization format. Escaping prevents values from colliding with the separator or the null sentinel.
SEPARATOR = "||"
ESCAPES = {"\\": "\\\\", "|": "\\|"}
NULL_SENTINEL = "\\N"

FINGERPRINT_LENGTH = 64


def fingerprint(columns: Iterable[Column | str]) -> Column:
    """Return the SHA-256 hex digest of string columns. Digests match exactly when all values match."""
    return sha2(_serialize_values(columns), 256)


def compact_fingerprint(columns: Iterable[Column | str]) -> Column:
    """Return a fingerprint for use within a job, skipping the hash if the serialized row is shorter than a digest."""
    serialized = _serialize_values(columns)
    return when(octet_length(serialized) < FINGERPRINT_LENGTH, serialized).otherwise(
        sha2(serialized, 256)
    )


def _serialize_values(columns: Iterable[Column | str]) -> Column:
    return concat_ws(
        SEPARATOR,
        *[
            coalesce(replace_literals(column, ESCAPES), lit(NULL_SENTINEL))
            for column in columns
        ],
    )
