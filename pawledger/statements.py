"""Reference SQL statements that define the expected query results.

Each `.sql` file is stored next to the code it describes, targets DuckDB with views named after
the input tables, and favours clear correctness over performance. Tests compare the Spark jobs
against them; no job runs them. A `{{name}}` placeholder expands to the contents of `name.sql`.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _find_sql_files()


def statement(name: str) -> str:
    """Return the named SQL statement with its placeholders expanded recursively."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: "\n" + statement(match[1]), template)
