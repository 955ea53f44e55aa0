"""Canonical string representations used to compare values across systems."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    format_string,
    inline,
    instr,
    lit,
    map_from_arrays,
    map_keys,
    regexp_replace,
    sort_array,
    struct,
    timestamp_add,
    to_json,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    MapType,
    StructType,
    TimestampType,
)

from tieout.functions.headers import named

# A double's string representation is guaranteed to be the shortest possible if it has at most this many digits.
EXACT_DOUBLE_DIGITS = 15


def to_canonical_string(value: Column, data_type: DataType) -> Column:
    """Convert ``value`` to a canonical string, independent of other rows and session config. Nulls are preserved."""
    match data_type:
        case BooleanType():
            return when(value, "True").when(~value, "False")
        case DecimalType(scale=scale):
            return call_function("format_number", value, lit("0.0" + "#" * (scale - 1)))
        case DoubleType():
            return _format_shortest_float(value)
        case TimestampType():
            return _to_utc_timestamp_ntz(value).cast("string")
        case BinaryType():
            return F.hex(value)
        case ArrayType() | MapType() | StructType():
            options = {"ignoreNullFields": "false", "timeZone": "UTC"}
            return to_json(_sort_nested_maps(value, data_type), options)
        case _:
            return value.cast("string")


def column_to_string(df: DataFrame, name: str) -> Column:
    """Return the named column of ``df`` as a canonical string."""
    return to_canonical_string(named(name), df.schema[name].dataType)


def stringify_columns(df: DataFrame) -> DataFrame:
    """Convert every column of ``df`` to a canonical string."""
    return df.select([column_to_string(df, name).alias(name) for name in df.columns])


def unpivot_as_strings(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a generator column that unpivots ``columns`` into ``column_name`` and canonical string ``value`` rows."""
    structs = [
        struct(
            lit(name).alias("column_name"), column_to_string(df, name).alias("value")
        )
        for name in columns
    ]
    return inline(
        array(structs).cast("array<struct<column_name: string, value: string>>")
    )


def _format_shortest_float(value: Column) -> Column:
    """Format a double as its shortest round-trip string.

    Before Java 19, scientific notation can include extra digits: 2e23 prints as 1.9999999999999998E23.
    """
    text = value.cast("string")
    may_have_extra_digits = instr(text, "E") > EXACT_DOUBLE_DIGITS + len(".E")
    candidates = []
    for digits in range(EXACT_DOUBLE_DIGITS, EXACT_DOUBLE_DIGITS + 3):
        candidate = format_string(f"%.{digits - 1}E", value)
        candidates.append(when(candidate.cast("double") == value, candidate))
    unpadded = regexp_replace(
        coalesce(*candidates, text), r"(?<=[0-9])0*E\+?(-?)0*", "E$1"
    )
    return when(may_have_extra_digits, unpadded).otherwise(text)


def _to_utc_timestamp_ntz(timestamp: Column) -> Column:
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )


def _sort_nested_maps(value: Column, data_type: DataType) -> Column:
    if "map<" not in data_type.simpleString():
        return value
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: _sort_nested_maps(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        keys = sort_array(map_keys(value))
        return map_from_arrays(
            keys,
            transform(
                keys, lambda key: _sort_nested_maps(value[key], data_type.valueType)
            ),
        )
    fields = [
        _sort_nested_maps(value[field.name], field.dataType).alias(field.name)
        for field in data_type
    ]
    return when(value.isNotNull(), struct(fields))
