"""DuckDB SQL reference implementations, used to verify query results independently.

`<name>.sql` defines the expected result of the query with that name, favouring simplicity over
scalability. A file may select from the plant's tables and from any other file by its name.
"""

from __future__ import annotations

import functools
import re
from importlib import resources


@functools.cache
def _load_sql_files() -> dict[str, str]:
    sql_files = [
        file
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".sql")
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def names() -> list[str]:
    return sorted(_load_sql_files())


def resolve_dependencies(name: str) -> dict[str, str]:
    """Return the SQL for `name` and its transitive dependencies, in topological order."""
    dependencies: dict[str, str] = {}
    for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[name]):
        if source in _load_sql_files():
            dependencies |= resolve_dependencies(source)
    return dependencies | {name: _load_sql_files()[name]}


def build_statement(name: str) -> str:
    """Build one SQL statement for `name`, with its dependencies as CTEs, that needs only the plant's tables."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
