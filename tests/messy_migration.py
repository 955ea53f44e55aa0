"""Generate a small migration dataset of edge cases: nulls, duplicates, skewed keys, ties and cycles.

All names, addresses and corrupted strings are synthetic. Values are sampled from small pools to
produce a wide range of collisions between rows.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

LONG_NAME = "Wolfeschlegel-Steinhausen-Bergerdorff-Vorau"
FIRST_NAMES = ["Ann", "Ann", "ann", "Anne", " Ann\N{NO-BREAK SPACE}"]
FIRST_NAMES += ["Zoë", "Zoe\N{COMBINING DIAERESIS}", "A||", "\U0001f600n", "", None]
LAST_NAMES = ["Lee", "Lee", "Le", "Leeds", "||Lee", "\\N", 'O"Neil, <b>\n', None]
LAST_NAMES += [
    LONG_NAME,
    LONG_NAME + "x",
    "x" + LONG_NAME + "x",
    LONG_NAME * 2,
    LONG_NAME[1:] + LONG_NAME + "s",
]
EMAILS = [
    "ann@a.example",
    "ann@a.example",
    "Ann@A.example ",
    "zoe@b.example",
    "nan",
    " ",
    "",
    None,
]
FLAGS = ["true", " TRUE\t", "1", "1.0", "Y", "0", "", None]
NAMES = [
    "Kitchen",
    " kitchen ",
    "Default",
    "All Locations",
    "Old - DO NOT USE",
    "\tSick",
    "a_b",
    "",
    None,
]
LOADED_NAMES = [
    "Load2_Kitchen",
    "Trial_wave_4_ kitchen",
    "L_Campus-Wide",
    "L_a_b",
    "L_",
    "_x",
    "L_a\nb",
    "",
    None,
]
SKILLS = [
    ["a", "b"],
    ["b", "a"],
    ["a", "a", "b"],
    ["a", None],
    [None, "a"],
    ['"q"\\'],
    [],
    None,
]
HOURS = [40.0, 40.0005, 40.002, 0.0, 1e-4, 1e7, 2e23, float("nan"), float("inf"), None]
PAY = ["20", "20.005", "20.0051", "20.01", "0", "-3.5", None]
DATES = [date(2025, 1, 1), date(2025, 1, 2), date(2025, 12, 31), date(2026, 1, 1), None]
CODES = [
    "3",
    " +4 ",
    "-0",
    "4.0",
    "\t4",
    "x",
    "",
    "2147483647",
    "2147483648",
    "-2147483648",
    "0" * 12 + "5",
    None,
]

UNITS = [1, 1, 1, 2, 3, 4, 5, -6, 99, None]
COMPANIES = [10, 10, 11, 12, None]
GROUPS = ["G1", "G1", "G2", "G3", "G4", "G5", "G6", "g1", "gone", None]
PEOPLE = ["P0"] * 25 + [f"P{number}" for number in range(1, 50)] + ["p1", "p60"]
START_TIME = datetime(2026, 3, 7, 23)
TIME_OFFSETS = [
    timedelta(minutes=minutes)
    for minutes in (-6, -5, 0, 0, 1, 61, 190, 1440, 1441, 1500, 4000)
]
TIME_OFFSETS += [timedelta(hours=24, microseconds=1), timedelta(microseconds=120_000)]

EDGE_CASE_RECORDS = [
    "",
    " ",
    ",",
    '"",""',
    "#1",
    '"a\nb","c""d"',
    "1, 2.50 ,2024-02-29,TRUE\t,\\",
]
EDGE_CASE_RECORDS += ["+1", "1,1.005", "1,1,2023-02-29"]


def write_tables(template_dir, output_dir, seed):
    """Write Parquet tables to ``output_dir`` using the schemas and control sheets in ``template_dir``."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_timestamp():
        return START_TIME + choice(TIME_OFFSETS)

    def make_identity():
        if choice([0, 0, 1]):
            return ("ann@a.example", "Ann", "Lee")
        return (choice(EMAILS), choice(FIRST_NAMES), choice(LAST_NAMES))

    def make_pay_rate(scale):
        amount = choice(PAY)
        return amount and round(Decimal(amount), scale)

    def make_flag():
        return choice([False] * 8 + [True, None])

    def make_raw_id(ids):
        value = choice(ids)
        return value and choice([value] * 6 + [f" {value}\N{NO-BREAK SPACE}", " "])

    def make_location():
        location_type = choice(["Building"] * 3 + ["building"])
        return choice(
            [
                None,
                (
                    location_type,
                    "Main",
                    choice("AB"),
                    "UTC",
                    choice([None, tuple("vwxyz")]),
                ),
            ]
        )

    def make_user(user_id):
        status = choice(["active"] * 4 + ["inactive", "terminated", "Active", None])
        employment_type = choice(["full_time"] * 6 + ["agency", "Agency", None])
        employment = (
            choice([1] * 9 + [None]),
            choice([1] * 9 + [None]),
            status,
            employment_type,
            choice([None] * 9 + [1]),
        )
        attributes = (
            choice(DATES),
            choice(DATES),
            choice(FLAGS),
            choice(NAMES),
            make_pay_rate(4),
            choice(HOURS),
            choice(SKILLS),
        )
        return (
            user_id,
            choice(UNITS),
            *employment,
            *make_identity(),
            *attributes,
            choice(LAST_NAMES),
            make_timestamp(),
        )

    def make_person():
        assignment = (
            choice(GROUPS),
            choice(GROUPS),
            choice(["", "B1", None]),
            choice(FLAGS),
            choice(LOADED_NAMES),
        )
        attributes = (
            make_pay_rate(2),
            choice(HOURS),
            choice(DATES),
            choice(SKILLS),
            choice(LAST_NAMES),
            make_timestamp(),
        )
        return (
            choice(PEOPLE[:60] + [f"X{number}" for number in range(20)]),
            *make_identity(),
            *assignment,
            *attributes,
        )

    def make_unit_setting():
        setting_type = choice(
            [
                "dept_aggregate",
                "time_off_reason",
                "feature_flag_enabled",
                "integration_mapping",
            ]
        )
        mapping = (
            choice(COMPANIES),
            choice([19, 19, 19, 7, None]),
            choice(["40", "040", None]),
            choice(CODES),
        )
        return (
            choice(UNITS),
            setting_type,
            choice(NAMES),
            choice(["shift_swap", "other", None]),
            *mapping,
        )

    def make_group_setting(number):
        setting_type = choice(["FeatureFlagEnabled", "FlsaCodeMap", "TimeOffReason"])
        feature = (
            choice(["00000000-0000-4000-8000-000000000001", None]),
            choice([True, False, None]),
        )
        other_fields = (
            choice(["40", None]),
            choice([2, 3, None]),
            choice(NAMES),
            choice([True, False, None]),
        )
        return (f"S{number}", setting_type, choice(GROUPS), *feature, *other_fields)

    def make_group(number):
        group_type = [
            "Company",
            "Site",
            "Department",
            "Site",
            "Company",
            "Department",
            "site",
            None,
        ][number - 1]
        return (
            f"G{number}",
            choice(LOADED_NAMES),
            group_type,
            choice([None, [], *[[make_location() for _ in range(5)]] * 6]),
        )

    def make_lookup_row(number):
        user_id = choice([*range(-5, 110), *[7] * 20, None])
        ids = (
            user_id,
            make_raw_id(PEOPLE),
            choice(UNITS[:6]),
            make_raw_id(GROUPS),
            choice(COMPANIES[:3]),
            make_raw_id(GROUPS),
        )
        return (number, *ids)

    changes = [
        (
            number,
            choice(PEOPLE + ["N1", "N2", "X1"]),
            choice([False, False, True]),
            *make_identity(),
            make_timestamp(),
            make_timestamp(),
        )
        for number in range(200)
    ]
    edges = [
        (
            choice(GROUPS),
            choice(GROUPS),
            choice(["R", "R", None]),
            choice([None, None, START_TIME]),
        )
        for _ in range(90)
    ]
    cycle_edges = [
        (f"C{number}", f"C{(number + 1) % 19}", None, None) for number in range(19)
    ]
    tables = {
        "org_unit": [
            (
                unit,
                choice(COMPANIES),
                choice(NAMES),
                choice("AB"),
                "UTC",
                None,
                make_flag(),
                make_flag(),
                make_flag(),
            )
            for unit in (1, 2, 3, 4, 5, -6, 7)
        ],
        "app_user": [make_user(number) for number in range(-5, 130)],
        "unit_setting": [make_unit_setting() for _ in range(200)],
        "org_group": [make_group(number) for number in range(1, 9)],
        "org_group_map": edges + cycle_edges,
        "person": [make_person() for _ in range(160)],
        "person_change": changes + changes[::7],
        "group_setting": [make_group_setting(number) for number in range(90)],
        "id_lookup": [make_lookup_row(number) for number in range(-20, 160)],
        "person_reload": [make_person() for _ in range(160)],
        "group_setting_reload": [make_group_setting(number) for number in range(90)],
    }
    for name in ("run_control", "column_mapping", "local_file"):
        tables[name] = [
            tuple(row.values())
            for row in pq.read_table(template_dir / f"{name}.parquet").to_pylist()
        ]
    for offset, file_name in (
        (10**6, "q_pay_rates_origin.csv"),
        (10**12, "q_employees_destination.csv"),
    ):
        tables["local_file"] += [
            (offset + number, file_name, record)
            for number, record in enumerate(EDGE_CASE_RECORDS)
        ]

    for name, rows in tables.items():
        rng.shuffle(rows)
        schema = pq.read_schema(template_dir / f"{name}.parquet")
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
