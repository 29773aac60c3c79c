"""Reference implementations of the queries in DuckDB SQL, used to test their results.

A query's SQL is stored in `sql/<query name>.sql` next to its module. It refers to an extract's
tables by their file names, and may use the views in `shared_views.sql`.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_VIEWS_PATH = Path(__file__).with_name("shared_views.sql")


def get_plain_sql(query: Callable) -> str | None:
    """Return the self-contained SQL for a query function, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not sql_path.exists():
        return None
    return prepend_shared_views(sql_path.read_text(encoding="utf-8"))


def prepend_shared_views(statement: str) -> str:
    """Prepend the shared view definitions to a SQL statement."""
    return f"{_SHARED_VIEWS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{statement}\n)"
