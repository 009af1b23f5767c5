"""Reference SQL definitions of each table, used as documentation and in tests.

The definitions live in the ``sql`` folders next to the code and use DuckDB's dialect and the default
dates. They compute results per day and per child, so they are independent of the algorithms in the
Spark plans. A ``-- uses: a, b`` line declares a definition's dependencies.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_definitions(*more_folders: Path) -> set[str]:
    """Return the names of the SQL definitions in this package and in ``more_folders``."""
    return set(_find_sql_files(*more_folders))


def build_definition_sql(name: str, *more_folders: Path) -> str:
    """Build a single SQL statement for ``name`` over the raw feeds, with its dependencies as CTEs."""
    sql_files = _find_sql_files(*more_folders)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = sql_files[cte_name].read_text(encoding="utf-8")
            for line in _USES_PATTERN.findall(sql):
                for dependency in line.split(", "):
                    add_cte(dependency)
            ctes[cte_name] = f"{cte_name} AS (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


@cache
def _find_sql_files(*more_folders: Path) -> dict[str, Path]:
    return {
        path.stem: path
        for folder in (Path(__file__).parent, *more_folders)
        for path in folder.rglob("*.sql")
    }
