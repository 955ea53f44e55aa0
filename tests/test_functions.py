"""Test column expressions against known values and against Python reference implementations on generated text."""

import csv
import hashlib
import io
import itertools
import json
import random
import struct
import unicodedata
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from tests import by_hand
from tests.support import rows_of
from tieout import SchemaError
from tieout.functions.canonical import stringify_columns
from tieout.functions.digests import fingerprint
from tieout.functions.headers import clean_header, clean_name, with_clean_headers
from tieout.functions.rules import bool_to_int, strip_prefix
from tieout.functions.status import match_percentage
from tieout.functions.text import escape_html, strip
from tieout.operators.differences import classify_mismatch


@pytest.fixture
def apply(table):
    """Return a helper that evaluates a single-column expression on each input string."""
    return lambda column_fn, texts: [
        row[0]
        for row in table("text string", *zip(texts))
        .select(column_fn(col("text")))
        .collect()
    ]


def generate_strings(tokens, max_tokens):
    return [
        "".join(parts)
        for size in range(max_tokens + 1)
        for parts in itertools.product(tokens, repeat=size)
    ]


def test_strip_matches_python_on_unicode_whitespace(apply):
    texts = [f"{char}é {char}x{char}" for char in map(chr, [*range(0x3100), 0xFEFF])]
    assert apply(strip, texts) == [text.strip() for text in texts]


def test_bool_to_int_treats_only_true_and_1_as_truthy(apply):
    assert set(apply(bool_to_int, ["TRUE", "true", " True\t", "1", "\xa01"])) == {1}
    assert set(
        apply(bool_to_int, ["FALSE", "0", "Y", "yes", "2", "1.0", "", None])
    ) == {0}


def test_strip_prefix_examples(apply):
    examples = {
        "Load2_HR": "HR",
        "Trial_wave_4_Front Desk": "FRONT DESK",
        "Load6_Retry_IT": "RETRY_IT",
        "night_shift": "SHIFT",
        "Our Home_East": "OUR HOME_EAST",
        "Load1_": "LOAD1_",
        "L1_straße": "STRASSE",
        "L1_a\nb": "L1_A\nB",
        "a_" * 20_000 + "End": "END",
        None: None,
    }
    assert apply(strip_prefix, examples) == list(examples.values())


def test_strip_prefix_matches_reference(apply):
    texts = generate_strings("aB_ \n", 6) + generate_strings(
        ["a_", "\xa0", "\r", "é", "_"], 5
    )
    assigned_chars = [
        char for char in map(chr, range(0x3100)) if unicodedata.category(char) != "Cn"
    ]
    texts += [
        text
        for char in assigned_chars
        if not char.isalpha()
        for text in (f"a{char}_b", f"a_{char}b")
    ]
    assert apply(strip_prefix, texts) == [by_hand.strip_prefix(text) for text in texts]


def test_clean_header_matches_clean_name_and_is_idempotent(apply):
    headers = generate_strings(
        ["\N{ZERO WIDTH SPACE}", "\N{ZERO WIDTH NO-BREAK SPACE}", " ", "Id"], 4
    )
    assert apply(clean_header, headers) == [clean_name(header) for header in headers]
    assert all(
        clean_name(clean_name(header)) == clean_name(header) for header in headers
    )


def test_header_cleaning_preserves_case_and_rejects_collisions(table):
    assert with_clean_headers(
        table("` Id ` int, `\N{ZERO WIDTH SPACE} Full name` int")
    ).columns == ["Id", "Full name"]
    with pytest.raises(SchemaError, match="collide"):
        with_clean_headers(table("`id ` int, `\N{ZERO WIDTH NO-BREAK SPACE}ID` int"))


@pytest.mark.parametrize(
    ("data_type", "value", "text"),
    [
        ("long", -1, "-1"),
        ("boolean", True, "True"),
        ("boolean", False, "False"),
        ("decimal(12,4)", Decimal("21.5"), "21.5"),
        ("decimal(12,4)", Decimal("200"), "200.0"),
        ("decimal(12,0)", Decimal("200"), "200.0"),
        ("decimal(20,10)", Decimal("0"), "0.0"),
        ("decimal(20,10)", Decimal("1E-9"), "0.000000001"),
        ("double", 1.5e-4, "1.5E-4"),
        ("double", 2e23, "2.0E23"),
        ("double", float("-inf"), "-Infinity"),
        ("date", date(2026, 1, 2), "2026-01-02"),
        (
            "timestamp_ntz",
            datetime(2026, 3, 8, 2, 30, 0, 120_000),
            "2026-03-08 02:30:00.12",
        ),
        ("timestamp", datetime(2026, 11, 1, 6, 30, tzinfo=UTC), "2026-11-01 06:30:00"),
        ("binary", b"\x00\xff", "00FF"),
        ("array<string>", ["b", None, 'a"'], '["b",null,"a\\""]'),
        ("array<map<string,int>>", [[("b", 1), ("a", None)]], '[{"a":null,"b":1}]'),
        (
            "struct<x:int,y:map<int,int>>",
            (None, [(2, 0), (1, 0)]),
            '{"x":null,"y":{"1":0,"2":0}}',
        ),
    ],
)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_canonical_string_is_independent_of_session_config(
    table, settings, data_type, value, text, ansi
):
    settings(
        {
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.ansi.enabled": ansi,
        }
    )
    assert rows_of(
        stringify_columns(table(f"value {data_type}", (value,), (None,)))
    ) == [(text,), (None,)]


def test_doubles_use_shortest_round_trip_representation(table):
    rng = random.Random(1)
    values = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(5000)]
    values += [
        float(f"{rng.randrange(10**digits)}e{exponent}")
        for digits in range(1, 18)
        for exponent in range(-30, 30)
    ]
    values = [value for value in values if 1e-300 < abs(value) < 1e300]
    texts = [
        text
        for (text,) in rows_of(stringify_columns(table("value double", *zip(values))))
    ]

    def count_significant_digits(text):
        return len(Decimal(text).normalize().as_tuple().digits)

    assert [float(text) for text in texts] == values
    assert [count_significant_digits(text) for text in texts] == [
        count_significant_digits(repr(value)) for value in values
    ]


def test_distinct_rows_have_distinct_fingerprints(table):
    texts = [None, *generate_strings("|\\N", 3)]
    rows = list(itertools.product(texts, texts))
    digests = dict(
        zip(
            rows,
            rows_of(table("a string, b string", *rows).select(fingerprint(["a", "b"]))),
        )
    )
    assert len(set(digests.values())) == len(rows)
    assert digests["N|\\", None] == (hashlib.sha256(rb"N\|\\||\N").hexdigest(),)


def test_match_percentage_rounds_half_to_even(table):
    cases = [
        (matches, total)
        for total in (1, 3, 16, 400, 2000)
        for matches in range(total + 1)
    ]
    cases += [(3 * 10**15 + offset, 2 * 10**18) for offset in (-1, 0, 1)]
    percentages = table("m long, t long", *cases, (0, 0)).select(
        match_percentage(col("m"), col("t"))
    )
    assert rows_of(percentages) == [
        (float(round(Fraction(100 * m, t), 1)),) for m, t in cases
    ] + [(0.0,)]


def test_escape_html_escapes_only_ampersands_angle_brackets_and_double_quotes(apply):
    assert apply(escape_html, ['<a b="&amp;">\'\n', None]) == [
        "&lt;a b=&quot;&amp;amp;&quot;&gt;'\n",
        "",
    ]


def test_classifies_mismatch_types(table):
    # Synthetic examples of corrupted names.
    cases = {
        (None, ""): "null_vs_empty",
        ("Ann", None): "lost",
        (None, "Ann"): "added",
        ("Ann\xa0", "Ann"): "white_space",
        ("Ann", " ANN"): "letter_case",
        ("Zo\xeb", "Zoe\N{COMBINING DIAERESIS}"): "unicode_form",
        (";", "\N{GREEK QUESTION MARK}"): "unicode_form",
        ("Annabel", "Anna"): "truncated",
        ("Zo\xeb", "Zo?"): "other",
    }
    classified_df = table("e string, a string", *cases).select(
        "e", "a", classify_mismatch(col("e"), col("a"))
    )
    assert {
        (expected, actual): mismatch_type
        for expected, actual, mismatch_type in classified_df.collect()
    } == cases
