"""Reference SQL for the jobs whose result plain SQL can state.

Each ``<query>.sql`` file beside the job modules computes a job's result
with DuckDB-dialect SQL over the landed tables, registered as views under
their table names.  Tests compare every job with its SQL.  A file may use
another query's result as ``{name}``; it is expanded to that query's SQL
as a subquery.  Files whose name starts with ``_`` hold shared parts
only and are not a query of their own.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent
_PLACEHOLDER = re.compile(r"\{(_?[a-z_]+)\}")


def _raw() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


def _expand(name: str, raw: dict[str, str], seen: tuple[str, ...] = ()) -> str:
    if name in seen:
        raise ValueError(f"circular reference through {name}")
    text = raw[name]

    def sub(m: re.Match) -> str:
        inner = _expand(m.group(1), raw, (*seen, name))
        return "(\n" + _strip_comments(inner) + "\n)"

    return _PLACEHOLDER.sub(sub, text)


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.strip().startswith("--")).strip().rstrip(";")


def oracle_queries() -> dict[str, str]:
    """Every reference SQL text, placeholders expanded, keyed by query name."""
    raw = _raw()
    return {name: _strip_comments(_expand(name, raw)) for name in raw if not name.startswith("_")}
