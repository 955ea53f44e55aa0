"""Test that joins optimized to reduce shuffling return the same result as a regular join."""

import pytest

from tests.support import to_multiset
from tieout.operators import joins


@pytest.mark.parametrize("words", [1, joins.BROADCAST_ROWS])
def test_bloom_semi_join_is_exact_regardless_of_filter_saturation(
    table, monkeypatch, words
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", words)
    rows = [(number // 2, f"row {number}") for number in range(-600, 600)]
    keys_df = table(
        "id long", (None,), (0,), *[(number,) for number in range(-399, 400, 3)]
    )
    matched_df = joins.bloom_semi_join(
        table("id long, note string", (None, "no id"), *rows), keys_df
    )
    assert to_multiset(matched_df) == to_multiset(
        row for row in rows if row[0] % 3 == 0
    )
