"""Helpers for comparing results and inspecting query plans."""

from collections import Counter
from pathlib import Path

import duckdb

from tieout.plans.definitions import prepend_shared_ctes


def rows_of(df):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def to_multiset(rows):
    """Count occurrences of each row, so comparisons ignore order but respect duplicates."""
    return Counter(
        _to_hashable(row)
        for row in (rows.collect() if hasattr(rows, "collect") else rows)
    )


def database(data_dir):
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection


def run_query(data_dir, query):
    """Run a DuckDB query on the tables in ``data_dir`` and return its rows. The query may use the shared CTEs."""
    return database(data_dir).sql(prepend_shared_ctes(query)).fetchall()


def executed_plan(df):
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return current_plan(df)


def current_plan(df):
    """Return the current physical plan, which is final once ``df`` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _to_hashable(value):
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return f"{value:.12g}" if isinstance(value, float) else value
