"""Reference implementations of the jobs in DuckDB SQL, used by the tests to verify results.

``sql/<module>/<function>.sql`` defines that function's expected output, favoring clarity over performance.
Queries can use the shared CTEs in ``sql/terms.sql`` and ``$SPACE``, which expands to all whitespace characters.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources

from tieout.functions.text import WHITESPACE

_SQL_FOLDER = resources.files("tieout.plans") / "sql"


def load_sql_definition(job: Callable) -> str | None:
    """Return a self-contained reference query for ``job``, or None if it has no SQL file.

    Jobs with approximate or only partially specified results have no reference query.
    """
    sql_file = _SQL_FOLDER / job.__module__.rpartition(".")[2] / f"{job.__name__}.sql"
    return (
        prepend_shared_ctes(sql_file.read_text("utf-8")) if sql_file.is_file() else None
    )


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to ``query`` and expand the ``$SPACE`` placeholder."""
    statement = (
        f"{(_SQL_FOLDER / 'terms.sql').read_text('utf-8')}SELECT * FROM (\n{query}\n)"
    )
    whitespace_expr = " || ".join(f"chr({ord(char)})" for char in WHITESPACE)
    return statement.replace("$SPACE", f"({whitespace_expr})")
