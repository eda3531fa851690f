"""Reference SQL for verifying query results against DuckDB.

The statements live in ``sql`` directories next to the code they describe. They favour clarity
over performance, and no job runs them. ``{{name first second}}`` includes another statement as a
subquery, substituting the arguments for its ``$1`` and ``$2`` placeholders.
"""

from __future__ import annotations

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_INCLUDE = re.compile(r"\{\{([^}]+)\}\}")


def load_sql(name: str, *args: str) -> str:
    """Load a SQL statement over the standard table names, expanding placeholders and includes."""
    sql = _FILES[name].read_text(encoding="utf-8")
    for position, arg in enumerate(args, start=1):
        sql = sql.replace(f"${position}", arg)
    return _INCLUDE.sub(lambda match: f"(\n{load_sql(*match[1].split())})", sql)
