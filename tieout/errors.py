"""Errors that a user can fix by changing a mapping, an input or a setting."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

# SQLSTATE classes for unsupported features, data errors, authentication failures, unknown databases and invalid SQL.
NON_RETRYABLE_SQL_STATES = ("0A", "22", "28", "3D", "3F", "42", "S0")


class AuditError(ValueError):
    """Base class for all errors explicitly raised by this library."""


class MappingError(AuditError):
    """A mapping is invalid regardless of the input data."""


class SchemaError(AuditError):
    """A table is missing a required column or has ambiguous column names."""


class TranslationError(AuditError):
    """An ID lookup is missing or cannot resolve each ID to a single value."""


class SourceError(AuditError):
    """Reading from a file, query or connection failed."""


def is_non_retryable(error: Exception) -> bool:
    """Return whether an error is caused by the data or configuration, so a retry would fail again.

    Any other error, such as a lost executor or unreachable storage, may be transient.
    """
    if isinstance(error, PySparkException):
        return (error.getSqlState() or "").startswith(NON_RETRYABLE_SQL_STATES)
    cause = error.java_exception if isinstance(error, Py4JJavaError) else None
    while cause is not None:
        getters = {"getSQLState", "getSqlState"}.intersection(dir(cause))
        if any(
            (getattr(cause, getter)() or "").startswith(NON_RETRYABLE_SQL_STATES)
            for getter in getters
        ):
            return True
        cause = cause.getCause()
    return isinstance(error, AuditError)
