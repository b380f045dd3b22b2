"""DuckDB reference definitions of the queries, used by the tests to validate the Spark results.

Each file in `sql` is a single SELECT over the landing tables. It may also reference other files by
name, declaring those dependencies in a comment line that starts with `-- uses:`. To apply a whole
definition to its own intermediate tables instead, it inlines it with `{{name}}`, or with
`{{name@2025-12-05}}` to override the run date.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_PREFIX = "-- uses:"
_NESTED_QUERY_PATTERN = re.compile(r"\{\{(\w+)(?:@([\d-]+))?\}\}")
_RUN_DATE_PATTERN = re.compile(r"DATE '[\d-]+' AS run_date")

SQL_QUERY_NAMES = frozenset(
    entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir()
)


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _build_dependency_graph(name: str) -> dict[str, list[str]]:
    lines = (
        line for line in _read_sql(name).splitlines() if line.startswith(_USES_PREFIX)
    )
    graph = {
        name: [
            dep.strip()
            for line in lines
            for dep in line[len(_USES_PREFIX) :].split(",")
        ]
    }
    for dep in graph[name]:
        graph.update(_build_dependency_graph(dep))
    return graph


def render_sql(name: str, run_date: str | None = None) -> str:
    """Render the named query as a self-contained statement with its dependencies as CTEs."""
    cte_names = TopologicalSorter(_build_dependency_graph(name)).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_read_sql(cte_name)})"
        for cte_name in cte_names
    )
    if run_date:
        ctes = _RUN_DATE_PATTERN.sub(f"DATE '{run_date}' AS run_date", ctes)
    ctes = _NESTED_QUERY_PATTERN.sub(
        lambda match: render_sql(match[1], match[2] or run_date), ctes
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
