"""Reference DuckDB queries for validating job results independently of Spark.

Each job's query is stored next to its code as ``<job>.sql``. A ``${name}`` placeholder expands
to the contents of ``name.sql``, so SQL shared by several queries is written only once.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_equivalent_sql(name: str) -> bool:
    """Return whether job ``name`` has an equivalent SQL query."""
    return name in _SQL_FILES


def load_equivalent_sql(name: str) -> str:
    """Load a query and expand its placeholders. It reads views named after the casework tables."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8").strip()
    return re.sub(r"\$\{(\w+)\}", lambda match: load_equivalent_sql(match[1]), sql)
