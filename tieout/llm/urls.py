"""URL allowlist and blocklist filtering that scales to millions of patterns.

Each rule is indexed by whichever of its literal tokens occurs in the fewest URLs. Joining a URL's tokens to
that index yields a few candidate rules, and only their regular expressions are evaluated.

Patterns are matched against the part of the URL after ``://``, with a syntax similar to ad-blocking lists:

- a leading ``||`` matches the start of the host or of any of its labels;
- ``*`` matches any text, and ``^`` matches the end or a separator: anything but a letter, a digit or one of ``_-.%``;
- a match never starts or ends inside a token, so ``bet`` matches ``/bet-now`` but not ``/alphabet``.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    size,
    struct,
    when,
    zeroifnull,
)

from tieout.errors import SourceError
from tieout.functions.text import null_to_empty, replace_literals
from tieout.llm.columns import ascii_lower
from tieout.operators.joins import join_null_safe, broadcast_if_small, fits_broadcast
from tieout.operators.salting import salted_join
from tieout.storage.scratch import materialise
from tieout.storage.tables import create_small_df

ALLOW, BLOCK = "allow", "block"

URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(.*)"

# Patterns for gambling, adult, pharmacy, spam and tracking pages.
BLOCKLIST_PATTERNS = (
    "casino",
    "poker",
    "free-bets",
    "sportsbook",
    "porn",
    "xxx",
    "||adult-*",
    "viagra",
    "cheap-pills",
    "||spam-*",
    "||ads.",
    "||ads-*",
    "/adserver/",
    "/redirect^*url=",
)


class UrlRule(NamedTuple):
    """A URL filter rule. If several match, the highest ``priority`` wins, then ``block``, then the last by name."""

    rule: str
    pattern: str
    verdict: str = BLOCK
    priority: int = 0
    match_case: bool = False


def site_rule(verdict: str, host: str, path: str = "") -> UrlRule:
    """Build a rule for a host and all its subdomains with path prefix ``path``. Longer rules take priority."""
    name = host.lower() + path
    return UrlRule(
        name,
        f"||{name}*" if path else f"||{name}^",
        verdict,
        priority=len(name),
        match_case=True,
    )


def create_rules_df(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Convert a small list of rules to the DataFrame that ``classify_urls`` expects."""
    return create_small_df(
        spark,
        rules,
        "rule string, pattern string, verdict string, priority int, match_case boolean",
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, *, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict`` for every page. ``rules`` has the columns of ``UrlRule``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with ASCII letters lowercased. The
    path runs from there to ``?``, ``#`` or the end. Both are empty if the URL is null or has no ``://``.
    If no rule matches, ``rule`` is null and the verdict is ``default``.

    Rows with null or duplicate ids each get their own result, and other columns are ignored. A pattern with no
    complete literal token, such as ``*bet*`` or null, raises an error, since it would have to be tested on every URL.
    """
    host, path, suffix = (
        regexp_extract(null_to_empty("url"), URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    parsed_df = pages.select(
        "page_id",
        ascii_lower(host).alias("host"),
        path.alias("path"),
        suffix.alias("rest"),
    )
    parsed_df = parsed_df.withColumn("address", concat("host", "path", "rest"))
    tokens = array_distinct(
        regexp_extract_all(ascii_lower("address"), lit("[a-z0-9]+"), 0)
    )
    # Include the id in the join key to avoid skew when one URL has been crawled many times.
    join_keys = ["page_id", "address"]
    url_tokens = parsed_df.select(*join_keys, explode(tokens).alias("token"))

    rule_index = materialise(index_rules(rules, url_tokens), "url-rules")
    if fits_broadcast(rule_index):
        candidates = url_tokens.join(broadcast(rule_index), "token")
    else:
        candidates = salted_join(url_tokens, rule_index, ["token"], "inner")
    best_matches = (
        candidates.filter(regexp_like("address", "expression"))
        .groupBy(join_keys)
        .agg(F.max(struct("priority", "verdict", "rule")).alias("winner"))
    )
    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    return join_null_safe(parsed_df, best_matches, join_keys).select(
        "page_id", "host", "path", "winner.rule", verdict
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each distinct rule with its regex ``expression`` and its least frequent ``token`` in ``url_tokens``."""
    token_pattern = r"(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])"
    literals = regexp_extract_all(
        ascii_lower(null_to_empty("pattern")), lit(token_pattern), 0
    )
    if invalid_rule := rules.filter(size(literals) == 0).first():
        raise SourceError(
            f"URL pattern {invalid_rule.pattern!r} has no whole literal token"
        )

    rule_columns = ["rule", "verdict", "priority", "expression"]
    rule_tokens = rules.withColumn("expression", _build_rule_regex()).select(
        *rule_columns, explode(literals).alias("token")
    )
    distinct_tokens = broadcast_if_small(
        materialise(rule_tokens.select("token").distinct(), "url-tokens")
    )
    token_counts = (
        join_null_safe(
            url_tokens.select("token"), distinct_tokens, ["token"], "left_semi"
        )
        .groupBy("token")
        .count()
    )
    sort_key = struct(zeroifnull("count"), -length("token"), "token")
    return (
        join_null_safe(rule_tokens, token_counts, ["token"])
        .groupBy(rule_columns)
        .agg(min_by("token", sort_key).alias("token"))
    )


def _build_rule_regex() -> Column:
    body = regexp_replace("pattern", r"\A\|\|", "")
    escaped = regexp_replace(body, r"[\p{Punct}&&[^*^]]", r"\\$0")
    return concat_ws(
        "",
        when(col("match_case"), "(?s)").otherwise("(?is)"),
        when(col("pattern").startswith("||"), r"\A(?:[^/?#]*\.)?"),
        when(body.rlike(r"\A\p{Alnum}"), r"(?<!\p{Alnum})"),
        replace_literals(escaped, {"*": ".*", "^": r"(?:[^\w.%-]|\z)"}),
        when(body.rlike(r"\p{Alnum}\z"), r"(?!\p{Alnum})"),
    )
