"""Reference implementations of the queries in DuckDB SQL.

Each `sql/NAME.sql` next to a job defines one result as simply as possible, ignoring scalability.
The tests compare the Spark jobs against these results. A statement reads the raw tables and the
results of the dependencies listed in its `-- uses:` line.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def build_statement(name: str) -> str:
    """Build the named statement as a single query over the raw tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    sql_by_name = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            sql_by_name |= _load_with_dependencies(dependency)
    return sql_by_name | {name: sql}
