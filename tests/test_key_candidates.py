"""Test that candidate key profiling gives exact counts without grouping every row by every column combination."""

from collections import Counter
from itertools import combinations, product

import pytest

from tests.support import to_multiset
from tieout.operators.profiling import profile_candidate_keys

SCHEMA = {"site": "long", "mail": "string", "name": "string"}

# Synthetic test rows.
EDGE_CASE_ROWS = {
    "none": [],
    "one of nulls": [(None, None, None)],
    "all unique": [(1, "a", "x"), (2, "b", "y"), (None, None, None)],
    "all twice": [(1, "a", "x"), (1, None, "y"), (None, None, None)] * 2,
    "no telling column": list(product([1, 2, None], ["a", "A", None], ["", " ", None])),
    "placeholders": [
        (n % 3 or None, [f"m{n}", f"m{n}", "none", None][n % 4], f"n{n % 5}")
        for n in range(100)
    ],
}


def reference_key_counts(rows, columns):
    for size in range(len(columns)):
        for subset in combinations(columns, size + 1):
            key_counts = Counter(
                tuple(row[list(SCHEMA).index(name)] for name in subset) for row in rows
            )
            null_key_count = sum(
                count for key, count in key_counts.items() if None in key
            )
            yield ",".join(subset), len(key_counts), [*key_counts.values()].count(
                1
            ), max(key_counts.values(), default=0), null_key_count


@pytest.mark.parametrize("columns", [("site", "mail", "name"), ("mail",)], ids=",".join)
@pytest.mark.parametrize("rows", EDGE_CASE_ROWS.values(), ids=EDGE_CASE_ROWS)
def test_counts_are_exact_for_every_column_combination(table, rows, columns):
    users = table(
        ", ".join(f"{name} {data_type}" for name, data_type in SCHEMA.items()), *rows
    )
    assert to_multiset(profile_candidate_keys(users, columns)) == to_multiset(
        reference_key_counts(rows, columns)
    )


@pytest.mark.parametrize(
    "columns", [["id", "a", "b", "c"], ["a", "b", "c", "id"]], ids=",".join
)
def test_rows_unique_on_one_column_are_not_shuffled_for_its_supersets(
    spark, stages_of, columns
):
    ids_df = spark.range(20_000, numPartitions=2)
    df = ids_df.selectExpr(
        "string(id) AS id", "id % 2 AS a", "id % 3 AS b", "id % 5 AS c"
    )
    stages = stages_of(lambda: profile_candidate_keys(df, columns).collect())
    assert 20_000 <= sum(stage.shuffleWriteRecords() for stage in stages) < 3 * 20_000
