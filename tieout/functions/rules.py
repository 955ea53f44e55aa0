"""Mapping rules that depend only on the input value. ``idmap`` requires a join; see ``operators.lookup``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, upper, when

from tieout.functions.text import strip

# The only flag values treated as true.
TRUE_VALUES = ("TRUE", "1")

# The characters that ``strip`` removes. Java matches this class several times faster than an explicit list.
_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"
_ANY_TOKEN = rf"[^_{_SPACE}]++_(?=[^\n]++\z)[{_SPACE}]*+"
_LOWER_CASE_TOKEN = rf"[a-z0-9]++_(?!\z)[{_SPACE}]*+"
LOAD_PREFIX = rf"\A{_ANY_TOKEN}(?:{_LOWER_CASE_TOKEN})*+"


def fold_case(text: Column | str) -> Column:
    """Trim and uppercase text, so unprefixed names are comparable with the output of ``strip_prefix``."""
    return upper(strip(text))


def bool_to_int(text: Column | str) -> Column:
    """Return 1 for ``TRUE`` or ``1``, ignoring case and padding, and 0 for anything else, including null."""
    return when(fold_case(text).isin(*TRUE_VALUES), 1).otherwise(0)


def strip_prefix(text: Column | str) -> Column:
    """Remove the prefix added to a name during loading and uppercase the result.

    The first ``token_`` is removed regardless of case; later tokens only while they consist of lowercase letters
    and digits. ``Trial_wave_4_Front Desk`` becomes ``FRONT DESK``, but ``Load6_Retry_IT`` becomes ``RETRY_IT``.
    Removing a prefix never empties a name, and multiline names keep their prefix. This rule is not idempotent.
    """
    return upper(regexp_replace(strip(text), LOAD_PREFIX, ""))
