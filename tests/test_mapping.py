"""Test validation of mapping objects and control sheets."""

import pytest

from tieout import (
    ApplyOn,
    ColumnRule,
    Dedupe,
    IdMap,
    Mapping,
    MappingError,
    Rule,
    SourceError,
)
from tieout.sources.control import MAX_CONTROL_ROWS, collect_control_rows

MAPPING_SHEET_SCHEMA = "ord long, mapping_file string, Source_Column string, Target_Column string, Rule_Type string, Is_Key string"
KEY_RULE = ColumnRule("id", "id", is_key=True)


@pytest.mark.parametrize(
    ("build", "message"),
    [
        (lambda: Mapping(ColumnRule("a", "b")), "at least one key"),
        (lambda: Mapping(KEY_RULE, ColumnRule("ID ", "b")), "repeats origin"),
        (lambda: Mapping(KEY_RULE, ColumnRule("a", "Id")), "repeats destination"),
        (lambda: ColumnRule("a", " "), "source and a target"),
        (lambda: ColumnRule("a", "b", "title_case"), "Unknown Rule"),
        (lambda: ColumnRule("a", "b", "idmap"), "lookup_column"),
        (lambda: IdMap("a", None), "return_column"),
        (lambda: IdMap("a", "b", "newest"), "Unknown Dedupe"),
    ],
)
def test_rejects_invalid_mapping(build, message):
    with pytest.raises(MappingError, match=message):
        build()


def test_enum_parsing_ignores_case_and_surrounding_whitespace():
    column = ColumnRule(
        "a", "b", " IdMap", apply_on="source ", idmap=IdMap("x", "y", "First")
    )
    assert (column.rule, column.apply_on, column.idmap.dedupe) == (
        Rule.IDMAP,
        ApplyOn.SOURCE,
        Dedupe.FIRST,
    )


def test_rejects_control_sheet_exceeding_row_limit(spark):
    with pytest.raises(SourceError, match="at most"):
        collect_control_rows(spark.range(MAX_CONTROL_ROWS + 1))
