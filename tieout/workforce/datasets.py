"""The six migrated datasets, each defined by its origin and destination extracts and a column mapping."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tieout.mapping.spec import ApplyOn, ColumnRule, IdMap, Mapping, Rule
from tieout.operators.compare import Sides, map_sides
from tieout.session import concurrently
from tieout.workforce import destination, origin
from tieout.workforce.scope import FULL_MIGRATION_SCOPE, Scope
from tieout.workforce.tables import COMPANY_ID_MAP, PERSON_ID_MAP, SITE_ID_MAP, Tables

Extract = Callable[[Tables, Scope], DataFrame]

# Extract functions, keyed by the query file names that a catalogue references.
EXTRACTS: dict[str, Extract] = {
    "q_departments_origin.sql": origin.departments,
    "q_departments_destination.sql": destination.departments,
    "q_employees_origin.sql": origin.employees,
    "q_employees_destination.sql": destination.employees,
    "q_sites_origin.sql": origin.sites,
    "q_sites_destination.sql": destination.sites,
    "q_feature_flags_origin.sql": origin.feature_flags,
    "q_feature_flags_destination.sql": destination.feature_flags,
    "q_flsa_code_map_origin.sql": origin.flsa_codes,
    "q_flsa_code_map_destination.sql": destination.flsa_codes,
    "q_time_off_reasons_origin.sql": origin.time_off_reasons,
    "q_time_off_reasons_destination.sql": destination.time_off_reasons,
}


@dataclass(frozen=True)
class MigratedDataset:
    """The in-code equivalent of a catalogue row and its mapping sheet."""

    name: str
    origin: Extract
    destination: Extract
    mapping: Mapping

    def sides(self, tables: Tables, scope: Scope = FULL_MIGRATION_SCOPE) -> Sides:
        """Build both extracts and apply the mapping to prepare them for comparison."""
        idmaps = [column.idmap for column in self.mapping.columns if column.idmap]
        *extracts, _ = concurrently(
            tables.spark,
            lambda: self.origin(tables, scope),
            lambda: self.destination(tables, scope),
            lambda: tables.lookup.prepare(*idmaps),
        )
        return map_sides(*extracts, self.mapping, tables.lookup)


def idmap_rule(
    source: str, target: str, idmap: IdMap, *, is_key: bool = False
) -> ColumnRule:
    """Build a rule that translates an origin ID to its destination ID using the lookup table."""
    return ColumnRule(
        source, target, Rule.IDMAP, is_key=is_key, apply_on=ApplyOn.SOURCE, idmap=idmap
    )


def strip_prefix_rule(source: str, target: str, *, is_key: bool = False) -> ColumnRule:
    """Build a rule that strips the prefix added to a destination name during the load."""
    return ColumnRule(
        source, target, Rule.STRIP_PREFIX, is_key=is_key, apply_on=ApplyOn.TARGET
    )


EMPLOYEES = MigratedDataset(
    "employees",
    origin.employees,
    destination.employees,
    Mapping(
        idmap_rule("employee_id", "person_id", PERSON_ID_MAP, is_key=True),
        idmap_rule("org_unit_id", "dest_site_id", SITE_ID_MAP),
        ColumnRule("email", "email"),
        ColumnRule("full_name", "full_name"),
    ),
)

DEPARTMENTS = MigratedDataset(
    "departments",
    origin.departments,
    destination.departments,
    Mapping(
        idmap_rule("origin_group_id", "dest_org_id", COMPANY_ID_MAP, is_key=True),
        strip_prefix_rule("dept_name", "dept_name", is_key=True),
        ColumnRule("dept_type", "dept_type"),
        ColumnRule("record_count", "record_count"),
    ),
)

SITES = MigratedDataset(
    "sites",
    origin.sites,
    destination.sites,
    Mapping(
        idmap_rule("origin_site_id", "dest_site_id", SITE_ID_MAP, is_key=True),
        strip_prefix_rule("name", "site_name"),
        ColumnRule("short_code", "abbreviation"),
        ColumnRule("time_zone", "timezone"),
    ),
)

FEATURE_FLAGS = MigratedDataset(
    "feature_flags",
    origin.feature_states,
    destination.feature_flags,
    Mapping(
        idmap_rule("origin_site_id", "dest_site_id", SITE_ID_MAP, is_key=True),
        ColumnRule("feature_flag", "feature_flag", Rule.BOOL_TO_INT),
    ),
)

FLSA_CODES = MigratedDataset(
    "flsa_codes",
    origin.flsa_codes,
    destination.flsa_codes,
    Mapping(
        idmap_rule("origin_site_id", "dest_site_id", SITE_ID_MAP, is_key=True),
        ColumnRule("flsa_code", "flsa_code", is_key=True),
        ColumnRule("flsa_value", "flsa_value"),
    ),
)

TIME_OFF_REASONS = MigratedDataset(
    "time_off_reasons",
    origin.time_off_reasons,
    destination.time_off_reasons,
    Mapping(
        idmap_rule("origin_group_id", "dest_org_id", COMPANY_ID_MAP, is_key=True),
        ColumnRule("reason_value", "reason_value", is_key=True),
        ColumnRule("is_active", "is_active", Rule.BOOL_TO_INT),
    ),
)

DATASETS = (EMPLOYEES, DEPARTMENTS, SITES, FEATURE_FLAGS, FLSA_CODES, TIME_OFF_REASONS)
