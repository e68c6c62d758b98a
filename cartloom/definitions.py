"""Reference DuckDB SQL for each query over the shop tables, used by the tests to validate query results.

Statements are stored in each package's ``sql`` folder. A ``-- uses: a, b`` directive declares
dependencies on other statements, which are included as CTEs.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_statement_files(*extra_roots: Path) -> dict[str, Path]:
    """Map statement names to their SQL files, searching the library and any extra roots."""
    return {
        path.stem: path
        for root in (Path(__file__).parent, *extra_roots)
        for path in root.glob("*/sql/*.sql")
    }


def resolve_definition(name: str, *extra_roots: Path) -> str:
    """Build self-contained SQL for the named statement, with its transitive dependencies as CTEs."""
    files = find_statement_files(*extra_roots)
    ctes = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
