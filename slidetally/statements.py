"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

Each query's SQL is in a file of the same name in its package's ``sql`` directory. It defines the
expected result without optimising for scale, and runs against views named after the input tables.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_CTES_PATH = Path(__file__).parent / "plans" / "sql" / "shared_terms.sql"


def with_shared_ctes(select_sql: str) -> str:
    """Prepend the shared CTEs, such as ``candidates`` and ``backlog``, to a SELECT statement."""
    return (
        f"{_SHARED_CTES_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{select_sql})"
    )


def get_query_sql(query: Callable) -> str | None:
    """Return the full reference SQL for a query function, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return with_shared_ctes(path.read_text(encoding="utf-8")) if path.exists() else None
