import random
import re
from collections import Counter

from pyspark.sql.functions import col

from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, collect_by_id, prose
from tests.support import to_multiset
from tieout.llm.quality import assess_quality, filter_by_quality, first_failed_line_rule

MENU = "Home | News | Shop | Contact"

# Synthetic lines, most of which are intentionally low quality.
EXPECTED_LINE_VIOLATIONS = {
    MENU: "navigation",
    "  Skip to content » ": "navigation",
    "© 2020 Some Firm. All Rights Reserved.": "boilerplate",
    "buy$$$ now!!! cheap### stuff*** here.": "punctuation",
    "a heading without any mark": "punctuation",
    "go go go go go on on on on.": "stutter",
    "A plain sentence, with a phone number after it. 555 0100": None,
    "Really?!": None,
    f"The privacy policy is discussed at length: {prose(1, 29)}": None,
    " \t": None,
}


def reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    counts = (
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return (
        len(words),
        *counts,
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_metrics_match_reference_implementation(table):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "x\nx\r\nx\n \n \n",
        prose(1, 100_000) + prose(1, 500),
        "ha " * 50_000,
    ]
    texts += [
        "".join(rng.choices(["a ", "b\n", "#\x0b"], [5, 2, 1], k=rng.randint(5, 90)))
        for _ in range(200)
    ]
    rows = collect_by_id(assess_quality(table(DOCUMENTS_SCHEMA, *enumerate(texts))))
    assert [tuple(rows[n])[1:7] for n in range(len(texts))] == [
        reference_metrics(text or "") for text in texts
    ]
    assert not any(row.kept and row.base_failed for row in rows.values())


def test_line_rules_report_expected_violations(table):
    assert (
        dict(
            table("line string", *zip(EXPECTED_LINE_VIOLATIONS))
            .select("line", first_failed_line_rule(col("line")))
            .collect()
        )
        == EXPECTED_LINE_VIOLATIONS
    )


def test_removes_failing_lines_then_drops_documents_that_lose_too_much_text(table):
    clean_text = prose(1) + "\n\n" + prose(2) + "\n"
    long_menu = " | ".join(f"entry{n}" for n in range(200))
    texts = [
        clean_text,
        clean_text,
        f"{MENU}\n{clean_text}",
        f"{clean_text}{long_menu}",
        "Too short.",
        "",
        None,
    ]
    rows = [(None, text, -1, "x", 7) for text in texts]
    documents_df = table(
        f"{DOCUMENTS_SCHEMA}, n_chars long, kept string, assessment int", *rows
    )
    expected = [(None, clean_text, -1, "x", 7)] * 2 + [
        (None, clean_text, len(clean_text), "x", 7)
    ]
    assert to_multiset(filter_by_quality(documents_df)) == to_multiset(expected)
