"""Reference SQL for validating query results against DuckDB.

Each statement is a `.sql` file in the `sql` directory next to its query. A line such as
`-- uses: a, b` declares dependencies on other statements, which are included as CTEs.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statement(name: str, *extra_dirs: Path) -> str:
    """Build self-contained SQL for a statement in this package or under `extra_dirs`."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    sql_files = {
        file.stem: file
        for directory in search_dirs
        for file in directory.rglob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
