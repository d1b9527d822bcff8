"""DuckDB reference queries for validating job results on modestly sized data.

Each query is a ``.sql`` file next to its job and reads the input tables by name. A
``-- Uses: a, b`` line makes the results of ``a.sql`` and ``b.sql`` available under those names.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- Uses: (.+)$", re.MULTILINE)


def load_sql(name: str) -> str:
    """Load the query in ``<name>.sql``, with its transitive dependencies prepended as CTEs."""
    statements: dict[str, str] = {}
    _collect_statements(name, statements)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_statements(name: str, statements: dict[str, str]) -> None:
    (path,) = Path(__file__).parent.rglob(f"{name}.sql")
    sql = path.read_text(encoding="utf-8")
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            _collect_statements(dependency, statements)
    statements.setdefault(name, sql)
