"""Conform one side of an audit to the target schema defined by its mapping."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tieout.errors import SchemaError, TranslationError
from tieout.functions.canonical import column_to_string
from tieout.functions.headers import find_column, named, require_distinct_names
from tieout.functions.rules import bool_to_int, fold_case, strip_prefix
from tieout.mapping.spec import ColumnRule, Mapping, Rule, Side
from tieout.operators.lookup import Lookup

# Prefix for columns that hold raw origin values, so a discrepancy can be traced back to its source row.
AUDIT_PREFIX = "_origin_"

log = logging.getLogger(__name__)


def conform(
    df: DataFrame,
    mapping: Mapping,
    side: Side | str,
    lookup: Lookup | None = None,
    *,
    audit_trail: bool = False,
) -> DataFrame:
    """Return one side's mapped columns as strings, with their target names and in mapping order.

    Column names are normalized and matched case-insensitively. A missing key column raises an error; other
    missing columns are treated as null and their rules still apply. If ``audit_trail`` is true, each raw value
    is appended as the string column ``_origin_<source>``, which is empty if the source column is missing.
    """
    side = Side(side)
    resolved_names = _locate_columns(df, mapping, side)
    input_df = df.select(
        [
            (lit(None).cast("string") if name is None else named(name)).alias(
                f"input_{index}"
            )
            for index, name in enumerate(resolved_names)
        ]
    )
    string_cols = [column_to_string(input_df, name) for name in input_df.columns]

    output_cols = []
    for index, (column, value) in enumerate(zip(mapping.columns, string_cols)):
        if column.rule is Rule.IDMAP and column.runs_on(side):
            if lookup is None:
                raise TranslationError(
                    f"The idmap of {column.source!r} needs a lookup table"
                )
            input_df = lookup.translate(
                input_df, f"input_{index}", column.idmap, into=f"translated_{index}"
            )
            value = col(f"translated_{index}")
        output_cols.append(_apply_value_rule(value, column, side).alias(column.target))
    if audit_trail:
        output_cols += [
            (lit("") if name is None else value).alias(AUDIT_PREFIX + column.source)
            for column, name, value in zip(mapping.columns, resolved_names, string_cols)
        ]
    return input_df.select(output_cols)


def _locate_columns(df: DataFrame, mapping: Mapping, side: Side) -> list[str | None]:
    require_distinct_names(df.columns, f"the {side}")
    resolved_names = [
        find_column(df, column.name_on(side)) for column in mapping.columns
    ]
    for column, name in zip(mapping.columns, resolved_names):
        if name is None and column.is_key:
            raise SchemaError(
                f"The {side} lacks the key column {column.name_on(side)!r}"
            )
        if name is None:
            log.warning(
                "The %s lacks the mapped column %r; it counts as null",
                side,
                column.name_on(side),
            )
    return resolved_names


def _apply_value_rule(value: Column, column: ColumnRule, side: Side) -> Column:
    match column.rule, column.runs_on(side), side:
        case Rule.BOOL_TO_INT, True, _:
            return bool_to_int(value).cast("string")
        case Rule.STRIP_PREFIX, True, _:
            return strip_prefix(value)
        case Rule.STRIP_PREFIX, False, Side.ORIGIN:
            return fold_case(value)
    return value
