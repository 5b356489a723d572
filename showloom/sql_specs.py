"""Reference SQL used to validate query results.

Each query's SQL is in ``sql/<query name>.sql`` next to its module, written in the DuckDB dialect
against the catalogue tables. It may use the CTEs defined in ``shared_terms.sql``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs to a SQL statement."""
    ctes = Path(__file__).with_name("shared_terms.sql").read_text(encoding="utf-8")
    return f"{ctes}SELECT * FROM (\n{statement})"


def sql_spec(query: Callable) -> str | None:
    """Return the query's self-contained reference SQL, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return with_shared_ctes(path.read_text(encoding="utf-8")) if path.exists() else None
