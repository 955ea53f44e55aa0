"""Naive reference implementation of the audit on lists of dicts, used to verify the Spark jobs."""

import csv
import io
import re
from collections import Counter, defaultdict
from fractions import Fraction

from tests.support import database
from tieout.plans.definitions import prepend_shared_ctes

EXTRACT_TERMS = {
    "departments": ("origin_departments", "destination_departments"),
    "employees": ("origin_employees", "destination_employees"),
    "sites": ("origin_sites", "destination_sites"),
    "feature_flags": ("origin_flags", "destination_flags"),
    "flsa_code_map": ("flsa_mappings", "destination_flsa_codes"),
    "time_off_reasons": ("origin_reasons", "destination_reasons"),
}


class InvalidDatasetError(Exception):
    """Raised when a dataset cannot be audited."""


def strip_prefix(text):
    if text is None:
        return None
    remainder = text.strip()
    prefix_pattern = r"[^_\s]+"
    while match := re.fullmatch(rf"{prefix_pattern}_([^\n]+)", remainder):
        remainder = match[1].strip()
        prefix_pattern = "[a-z0-9]+"
    return remainder.upper()


def statuses(expected, actual):
    """Full outer join two lists of (key, values) into (key, expected values, actual values, status) rows."""
    actual_by_key = defaultdict(list)
    for key, values in actual:
        actual_by_key[key].append(values)
    rows = []
    for key, expected_values in expected:
        rows += [
            (
                key,
                expected_values,
                actual_values,
                "MATCH" if actual_values == expected_values else "MISMATCH",
            )
            for actual_values in actual_by_key.get(key, [])
        ]
        rows += (
            []
            if key in actual_by_key
            else [(key, expected_values, None, "MISSING_IN_DEST")]
        )
    origin_keys = {key for key, _ in expected}
    return rows + [
        (key, None, actual_values, "EXTRA_IN_DEST")
        for key, actual_values in actual
        if key not in origin_keys
    ]


def scorecard(status_names):
    status_counts = Counter(status_names)
    counts = [
        status_counts[name]
        for name in ("MATCH", "MISMATCH", "MISSING_IN_DEST", "EXTRA_IN_DEST")
    ]
    match_percentage = float(round(Fraction(100 * counts[0], sum(counts) or 1), 1))
    return (
        "Failed" if counts[1] or counts[2] else "Passed",
        *counts,
        sum(counts),
        match_percentage,
    )


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


class CatalogueAudit:
    """Compute scorecards keyed by ``ord`` for a directory of tables. Invalid datasets map to None."""

    def __init__(self, data_dir, unusable_mappings, unconnected_datasets):
        self.database = database(data_dir)
        self.unusable_mappings = unusable_mappings
        self.unconnected_datasets = unconnected_datasets
        # Failing keys and events from the latest run, per audited dataset.
        self.failing_keys, self.events = {}, {}

    def local(self):
        return self._run(("LOCAL", "CSV"), self._export)

    def live(self):
        return self._run(("YES", "TRUE", "1"), self._extract)

    def _run(self, flags, reader):
        results = {}
        for dataset in self._records(
            f"FROM run_control WHERE sheet = 'catalogue' AND upper(enabled) IN {flags}"
        )[1]:
            try:
                results[dataset["ord"]] = self._audit(dataset, reader)
            except InvalidDatasetError:
                results[dataset["ord"]] = None
        return results

    def _audit(self, dataset, reader):
        _, rules = self._records(
            "FROM mapping_cells WHERE source_column || target_column IS NOT NULL"
        )
        rules = [
            rule for rule in rules if rule["mapping_file"] == dataset["mapping_file"]
        ]
        has_mapping = rules and dataset["mapping_file"] not in self.unusable_mappings
        if not has_mapping or dataset["ord"] in self.unconnected_datasets:
            raise InvalidDatasetError
        lookup_file = (dataset["lookup_file"] or "").strip()
        lookup = reader(lookup_file) if lookup_file else ([], [])
        sides = {
            "origin": (
                *reader(dataset["origin_query_file"]),
                rules,
                "source_column",
                "SOURCE",
                lookup,
            ),
            "destination": (
                *reader(dataset["destination_query_file"]),
                rules,
                "target_column",
                "TARGET",
                lookup,
            ),
        }
        rows = statuses(*(_normalize_rows(*side) for side in sides.values()))
        self.failing_keys[dataset["ord"]] = {
            row[0] for row in rows if row[-1] in ("MISMATCH", "MISSING_IN_DEST")
        }
        self.events[dataset["ord"]] = [
            event for name, side in sides.items() for event in _events(name, *side[1:])
        ]
        return scorecard(row[-1] for row in rows)

    def _export(self, file_name):
        result = self.database.execute(
            "SELECT csv_text FROM local_file WHERE file_name = ? ORDER BY record_no",
            [file_name],
        )
        records = [
            next(csv.reader(io.StringIO(text)), [""]) for (text,) in result.fetchall()
        ]
        if not records:
            raise InvalidDatasetError
        zero_width_pattern = "[\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NO-BREAK SPACE}]"
        header = [
            re.sub(zero_width_pattern, "", cell).strip().lower() for cell in records[0]
        ]
        if len(set(header)) < len(header) or max(map(len, records)) > len(header):
            raise InvalidDatasetError
        return header, [
            {name: cell or None for name, cell in zip(header, record)}
            for record in records[1:]
        ]

    def _extract(self, file_name):
        relations = {"id_lookup": "id_lookup"}
        for dataset, (origin, destination) in EXTRACT_TERMS.items():
            relations |= {
                f"q_{dataset}_origin.sql": origin,
                f"q_{dataset}_destination.sql": destination,
            }
        if file_name not in relations:
            raise InvalidDatasetError
        header, rows = self._records(f"FROM {relations[file_name]}")
        rows.sort(key=lambda row: row.get("ord", 0))
        return header, [
            {name: None if value is None else str(value) for name, value in row.items()}
            for row in rows
        ]

    def _records(self, query):
        result = self.database.sql(prepend_shared_ctes(query))
        return result.columns, [
            dict(zip(result.columns, row)) for row in result.fetchall()
        ]


def _normalize_rows(header, rows, rules, name_field, side, lookup):
    key_rules, value_rules = [], []
    for rule in rules:
        name = rule[name_field].lower()
        if rule["is_key"] and name not in header:
            raise InvalidDatasetError
        (key_rules if rule["is_key"] else value_rules).append(
            (name, _build_rule_function(rule, side, lookup))
        )
    return [
        tuple(
            tuple(transform(row.get(name)) for name, transform in group)
            for group in (key_rules, value_rules)
        )
        for row in rows
    ]


def _events(side_name, rows, rules, name_field, side, lookup):
    yield "loaded", side_name, None, len(rows), None
    for rule in rules:
        if rule["rule"] == "idmap" and rule["apply_on"] in (side, "BOTH"):
            map_id = _build_rule_function(rule, side, lookup)
            unmapped = [
                text
                for row in rows
                if map_id(text := row.get(rule[name_field].lower())) is None
            ]
            examples = list(
                dict.fromkeys(text.strip() for text in unmapped if text is not None)
            )[:5]
            if unmapped:
                yield "unmapped", side_name, rule["target_column"], len(
                    unmapped
                ), examples


def _build_rule_function(rule, side, lookup):
    if rule["apply_on"] not in (side, "BOTH"):
        should_normalize = rule["rule"] == "strip_prefix" and side == "SOURCE"
        return lambda text: text and text.strip().upper() if should_normalize else text
    if rule["rule"] == "idmap":
        id_map = _translation(*lookup, rule)
        return lambda text: id_map.get((text or "").strip())
    if rule["rule"] == "bool_to_int":
        return lambda text: str(int((text or "").strip().upper() in ("TRUE", "1")))
    return strip_prefix if rule["rule"] == "strip_prefix" else lambda text: text


def _translation(header, rows, rule):
    columns = [rule["lookup_column"].lower(), rule["return_column"].lower()]
    if not set(columns) <= set(header):
        raise InvalidDatasetError
    values_by_key = defaultdict(list)
    for row in rows:
        key, value = ((row.get(name) or "").strip() for name in columns)
        if key and value:
            values_by_key[key].append(value)
    if not rule["dedupe"] and any(
        len(set(values)) > 1 for values in values_by_key.values()
    ):
        raise InvalidDatasetError
    strategies = {
        "last": lambda values: values[-1],
        "most_common": lambda values: Counter(values).most_common(1)[0][0],
    }
    return {
        key: strategies.get(rule["dedupe"], lambda values: values[0])(values)
        for key, values in values_by_key.items()
    }
