import re

import pytest

from tests.llm.support import DOCUMENTS_SCHEMA, collect_by_id, words
from tests.support import to_multiset
from tieout.llm import licenses
from tieout.llm.license_templates import TEMPLATES, LicenseTemplate
from tieout.llm.licenses import scan_licenses

NOTICE_WORDS = [f"w{number}" for number in range(40)]
CUSTOM_TEMPLATES = [LicenseTemplate("own", " ".join(NOTICE_WORDS))]


def spans(table, texts, templates=TEMPLATES):
    rows = collect_by_id(
        scan_licenses(table(DOCUMENTS_SCHEMA, *enumerate(texts)), templates)
    )
    return [
        [(s.label, s.first_word, s.last_word, round(s.score, 3)) for s in rows[n].spans]
        for n in range(len(texts))
    ]


def test_finds_all_exact_license_name_matches_and_no_partial_matches(table):
    texts = [
        "MIT-License, mit\nLICENSE",
        "general public x license",
        "émit license mit licenses",
        "license",
        None,
    ]
    assert spans(table, texts) == [
        [("mit", 0, 1, 1.0), ("mit", 2, 3, 1.0)],
        [],
        [],
        [],
        [],
    ]


def test_notice_matching_tolerates_insertions_and_deletions(table):
    texts = [
        words(1, 10) + NOTICE_WORDS + words(2, 10),
        NOTICE_WORDS[:20] + ["two", "more"] + NOTICE_WORDS[20:],
        NOTICE_WORDS[:10] + NOTICE_WORDS[12:30] + ["x"] + NOTICE_WORDS[31:],
        NOTICE_WORDS + NOTICE_WORDS,
        NOTICE_WORDS[:20],
        NOTICE_WORDS[20:] + NOTICE_WORDS[:20],
        NOTICE_WORDS[:20] + words(3, 30) + NOTICE_WORDS[20:],
        words(4, 100_000) + NOTICE_WORDS,
    ]
    assert spans(table, [" ".join(text) for text in texts], CUSTOM_TEMPLATES) == [
        [("own", 10, 49, 1.0)],
        [("own", 0, 41, 0.952)],
        [("own", 0, 37, 0.925)],
        [("own", 0, 39, 1.0), ("own", 40, 79, 1.0)],
        [],
        [],
        [],
        [("own", 100_000, 100_039, 1.0)],
    ]


def test_every_builtin_template_matches_its_own_text(table):
    results = spans(table, [template.text for template in TEMPLATES])
    for template, template_spans in zip(TEMPLATES, results, strict=True):
        assert any(
            span[:2] == (template.label, 0) and span[3] == 1 for span in template_spans
        )


def test_rows_with_duplicate_ids_are_scanned_independently(table):
    rows = [
        (1, "mit license"),
        (1, "mit license"),
        (1, "none"),
        (None, "an apache license"),
        (None, None),
    ]
    result_df = scan_licenses(table(DOCUMENTS_SCHEMA, *rows)).select(
        "doc_id", "n_words", "spans.label"
    )
    assert to_multiset(result_df) == to_multiset(
        [
            (1, 2, ["mit"]),
            (1, 2, ["mit"]),
            (1, 1, []),
            (None, 3, ["apache"]),
            (None, 0, []),
        ]
    )


def test_finds_matches_when_index_is_too_large_to_broadcast(table, monkeypatch):
    monkeypatch.setattr(licenses, "BROADCAST_CHARACTERS", 0)
    templates = [
        *CUSTOM_TEMPLATES,
        LicenseTemplate("word", "copyleft"),
        LicenseTemplate("nothing", "..."),
    ]
    assert spans(table, [" ".join([*NOTICE_WORDS, "Copyleft"])], templates) == [
        [("own", 0, 39, 1.0), ("word", 40, 40, 1.0)]
    ]


def test_scans_text_once_using_builtin_functions(spark, table, plans_of, tmp_path):
    table(DOCUMENTS_SCHEMA, (1, "MIT License")).write.parquet(
        path := str(tmp_path / "documents")
    )
    plans = plans_of(lambda: scan_licenses(spark.read.parquet(path)).collect())
    assert len(re.findall(r"FileScan parquet \[[^\]]*\btext#", plans)) == 1
    assert not [
        name
        for name in ("Python", "Arrow", "Cartesian", "NestedLoop", "SinglePartition")
        if name in plans
    ]


@pytest.mark.parametrize("broadcast_characters", [licenses.BROADCAST_CHARACTERS, -1])
@pytest.mark.parametrize("templates", [TEMPLATES, []], ids=["stock", "none"])
def test_returns_word_count_for_every_row(
    table, monkeypatch, templates, broadcast_characters
):
    monkeypatch.setattr(licenses, "BROADCAST_CHARACTERS", broadcast_characters)
    # Synthetic inputs: blank texts, every ASCII character, and non-ASCII whitespace and symbols.
    word_counts = {
        None: 0,
        "": 0,
        " \n-_": 0,
        ".MIT  License.": 2,
        "".join(map(chr, range(128))): 3,
        "a\xa0b—c 😀": 2,
    }
    rows = [(doc_id, text) for doc_id in (1, 1, None) for text in word_counts]
    result_df = scan_licenses(table(DOCUMENTS_SCHEMA, *rows), templates).select(
        "doc_id", "n_words"
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, word_counts[text]) for doc_id, text in rows
    )


def test_matching_is_case_insensitive_for_ascii_only(table):
    templates = [
        LicenseTemplate("work", "Work License"),
        LicenseTemplate("state", "Licence État"),
    ]
    texts = [
        "WORK LICENSE",
        "WOR\N{KELVIN SIGN} LICENSE",
        "LICENCE ÉTAT",
        "licence état",
    ]
    assert spans(table, texts, templates) == [
        [("work", 0, 1, 1.0)],
        [],
        [("state", 0, 1, 1.0)],
        [],
    ]
