"""Loader for the DuckDB SQL statements stored alongside the plans.

A file can declare dependencies on other files in a ``-- uses:`` line; they are included as common table expressions.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }


def _get_dependencies(name: str) -> list[str]:
    return [
        dep
        for line in re.findall(
            r"^-- uses: (.*)$", _load_sql_statements()[name], re.MULTILINE
        )
        for dep in line.split(", ")
    ]


def list_statement_names() -> list[str]:
    """Return the sorted names of all statements, including those used only as dependencies."""
    return sorted(_load_sql_statements())


def statement(name: str) -> str:
    """Build a self-contained SQL statement that queries views named after the input tables."""
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = _get_dependencies(current)
        pending += dependencies[current]
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_statements()[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
