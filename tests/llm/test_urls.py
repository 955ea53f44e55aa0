import pytest

from tests.llm.support import collect_by_id
from tests.support import to_multiset
from tieout import SourceError
from tieout.llm.jobs import SITE_RULES
from tieout.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    index_rules,
    classify_urls,
    create_rules_df,
    site_rule,
)
from tieout.operators import joins

SITE_CASES = {
    "http://a.com/x": ("a.com", "/x", "com/", ALLOW),
    "HTTP://Sub.Example.COM/en/1?q#f": (
        "sub.example.com",
        "/en/1",
        "example.com/en/",
        BLOCK,
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://myexample.com/en/": ("myexample.com", "/en/", "com/", ALLOW),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "http://net/fr/\nx": ("net", "/fr/\nx", "net/fr/", BLOCK),
    "http://a.com": ("a.com", "", None, ALLOW),
    "http://a.net:80/es/": ("a.net:80", "/es/", None, ALLOW),
    "http://É.org?to=http://b.net/es/": ("É.org", "", None, ALLOW),
    "http://a.org/b.net/es/": ("a.org", "/b.net/es/", None, ALLOW),
    "a.net/es/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
    "x://b.net/es/"
    + "a/" * 100_000: ("b.net", "/es/" + "a/" * 100_000, "net/es/", BLOCK),
}


def collect_verdicts(spark, table, urls, rules):
    rows = collect_by_id(
        classify_urls(
            table("page_id long, url string", *enumerate(urls)),
            create_rules_df(spark, rules),
        )
    )
    return {url: tuple(rows[page_id])[1:] for page_id, url in enumerate(urls)}


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 0])
def test_longest_matching_site_rule_takes_precedence(
    spark, table, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    assert collect_verdicts(spark, table, SITE_CASES, SITE_RULES) == SITE_CASES


def test_pattern_matching_and_tie_breaking(spark, table):
    rules = [
        UrlRule(pattern, pattern)
        for pattern in ("bet", "/ad/*.gif^", "||track*.io/", "q=(1+1)")
    ]
    rules += [UrlRule("tied", "bet", ALLOW), site_rule(BLOCK, "Bad.org")]
    expected = {
        "http://a.org/BET-now": "bet",
        "http://a.org/alphabet": None,
        "http://a.org/ad/x/y.gif?z": "/ad/*.gif^",
        "http://a.org/ad/x.gif.html": None,
        "http://cdn.tracker7.io/": "||track*.io/",
        "http://backtrack.io/": None,
        "http://a.org/?q=(1+1)": "q=(1+1)",
        "http://www.bad.org:8080": "bad.org",
        "http://bad.org.uk/": None,
    }
    actual = collect_verdicts(spark, table, expected, rules)
    assert {url: fields[2:] for url, fields in actual.items()} == {
        url: (rule, BLOCK if rule else ALLOW) for url, rule in expected.items()
    }


def test_rules_are_indexed_by_least_frequent_token(spark, table):
    tokens = table(
        "token string",
        *[("com",)] * 5,
        *[("example",)] * 4,
        *[("en",)] * 2,
        ("www",),
        *[("net",)] * 3,
    )
    index = index_rules(create_rules_df(spark, SITE_RULES), tokens)
    assert dict(index.select("rule", "token").collect()) == {
        "com/": "com",
        "example.com/en/": "en",
        "www.example.com/en/": "www",
        "net/es/": "es",
        "net/fr/": "fr",
    }


def test_rejects_rule_without_literal_token(spark, table):
    with pytest.raises(SourceError, match="no whole literal token"):
        collect_verdicts(spark, table, ["http://a.org/"], [UrlRule("vague", "*bet*")])


def test_rows_with_duplicate_ids_are_classified_independently(spark, table):
    pages = table(
        "page_id long, url string", *[(None, "x://net/es/")] * 2, (None, "x://org/")
    )
    verdicts = classify_urls(pages, create_rules_df(spark, SITE_RULES)).select(
        "host", "verdict"
    )
    assert to_multiset(verdicts) == to_multiset(
        [("net", BLOCK), ("net", BLOCK), ("org", ALLOW)]
    )
