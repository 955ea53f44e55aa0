"""Immutable column mapping specifications, validated on construction."""

from __future__ import annotations

from dataclasses import KW_ONLY, dataclass
from enum import StrEnum

from tieout.errors import MappingError


class _Choice(StrEnum):
    """A string enum whose lookup ignores case and surrounding whitespace."""

    @classmethod
    def _missing_(cls, value):
        for member in cls:
            if member.value.lower() == str(value).strip().lower():
                return member
        raise MappingError(
            f"Unknown {cls.__name__} {value!r}; expected one of {', '.join(cls)}"
        )

    @classmethod
    def names(cls) -> list[str]:
        return [member.value for member in cls]


class Side(_Choice):
    """One side of a migration: the origin system or the destination system."""

    ORIGIN = "origin"
    DESTINATION = "destination"


class Rule(_Choice):
    """How a column is normalized for comparison; see ``functions.rules`` and ``operators.lookup``."""

    DIRECT = "direct"
    BOOL_TO_INT = "bool_to_int"
    IDMAP = "idmap"
    STRIP_PREFIX = "strip_prefix"


class ApplyOn(_Choice):
    """Whether a rule applies to the origin, the destination or both."""

    SOURCE = "SOURCE"
    TARGET = "TARGET"
    BOTH = "BOTH"


class Dedupe(_Choice):
    """The deduplication strategy for ids with multiple matches in the lookup table."""

    FIRST = "first"
    LAST = "last"
    MOST_COMMON = "most_common"


@dataclass(frozen=True)
class IdMap:
    """The parameters of an ``idmap`` rule. Without ``dedupe``, conflicting entries are an error."""

    lookup_column: str
    return_column: str
    dedupe: Dedupe | None = None

    def __post_init__(self):
        if not (self.lookup_column and self.return_column):
            raise MappingError("An idmap needs both lookup_column and return_column")
        object.__setattr__(self, "dedupe", Dedupe(self.dedupe) if self.dedupe else None)


@dataclass(frozen=True)
class ColumnRule:
    """An origin column, its destination column and the rule that normalizes them for comparison."""

    source: str
    target: str
    rule: Rule = Rule.DIRECT
    _: KW_ONLY
    is_key: bool = False
    apply_on: ApplyOn = ApplyOn.BOTH
    idmap: IdMap | None = None

    def __post_init__(self):
        object.__setattr__(self, "rule", Rule(self.rule))
        object.__setattr__(self, "apply_on", ApplyOn(self.apply_on))
        if not (self.source.strip() and self.target.strip()):
            raise MappingError("A mapped column needs both a source and a target name")
        if self.rule is Rule.IDMAP and self.idmap is None:
            raise MappingError(
                f"The idmap of {self.source!r} needs lookup_column and return_column"
            )

    def name_on(self, side: Side) -> str:
        """Return the column's name in the given side's raw table."""
        return self.source if side is Side.ORIGIN else self.target

    def runs_on(self, side: Side) -> bool:
        """Return whether the rule applies to the given side."""
        return self.apply_on is not (
            ApplyOn.TARGET if side is Side.ORIGIN else ApplyOn.SOURCE
        )


@dataclass(frozen=True, init=False)
class Mapping:
    """The column rules for one dataset, in output order. At least one column must be a key."""

    columns: tuple[ColumnRule, ...]

    def __init__(self, *columns: ColumnRule):
        object.__setattr__(self, "columns", columns)
        if not self.keys:
            raise MappingError("A mapping needs at least one key column")
        for side in Side:
            names = [column.name_on(side).strip().lower() for column in columns]
            if duplicates := sorted({name for name in names if names.count(name) > 1}):
                raise MappingError(f"The mapping repeats {side} columns: {duplicates}")

    @property
    def keys(self) -> list[str]:
        """The target names of the key columns."""
        return [column.target for column in self.columns if column.is_key]
