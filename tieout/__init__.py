"""Audit data migrations with Spark: map two tables, reconcile them, report and score."""

from tieout.errors import (
    AuditError,
    MappingError,
    SchemaError,
    SourceError,
    TranslationError,
)
from tieout.functions.headers import with_clean_headers
from tieout.mapping.spec import ApplyOn, ColumnRule, Dedupe, IdMap, Mapping, Rule, Side
from tieout.operators.compare import Sides, align_sides, compare, map_sides, reconcile
from tieout.operators.conform import conform
from tieout.operators.counting import count_by_key
from tieout.operators.lookup import Lookup
from tieout.operators.scoring import count_statuses, scorecard, status_summary
from tieout.session import build_session
from tieout.sinks.reports import Reports
from tieout.sinks.snapshots import new_stamp, read_snapshot, write_snapshot
from tieout.sources.csv_files import read_csv

__all__ = [
    "ApplyOn",
    "AuditError",
    "ColumnRule",
    "Dedupe",
    "IdMap",
    "Lookup",
    "Mapping",
    "MappingError",
    "Reports",
    "Rule",
    "SchemaError",
    "Side",
    "Sides",
    "SourceError",
    "TranslationError",
    "align_sides",
    "build_session",
    "compare",
    "conform",
    "count_by_key",
    "count_statuses",
    "map_sides",
    "new_stamp",
    "read_csv",
    "read_snapshot",
    "reconcile",
    "scorecard",
    "status_summary",
    "with_clean_headers",
    "write_snapshot",
]
