"""Load the ``.sql`` files stored alongside the plans, which are independent reference implementations for DuckDB.

A file declares its dependencies in a ``-- uses: first, second`` line and can then query each one as a table.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def sql_paths(*extra_folders: Path) -> dict[str, Path]:
    """Return the path of every SQL file in the library and in ``extra_folders``, keyed by name."""
    return {
        path.stem: path
        for folder in (Path(__file__).parent, *extra_folders)
        for path in folder.rglob("*.sql")
    }


def load_sql(name: str, *extra_folders: Path) -> str:
    """Combine ``<name>.sql`` and its dependencies, as CTEs, into a single query over the input tables."""
    paths = sql_paths(*extra_folders)
    statements: dict[str, str] = {}

    def add_with_dependencies(cte_name: str) -> None:
        sql = paths[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_with_dependencies(dependency)
        statements[cte_name] = sql

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
