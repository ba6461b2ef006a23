"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The queries are in ``sql/`` next to the jobs. They are written for clarity, not for scale, and the
tests compare each job with its reference query. A query may reference another as a table.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_SQL_FILES = {path.stem: path for path in _PACKAGE.glob("*/sql/**/*.sql")}
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(path.stem for path in _PACKAGE.glob("*/sql/*.sql"))


def _collect_dependencies(name: str, queries: dict[str, str]) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    for dependency in _TABLE_REFERENCE_PATTERN.findall(sql):
        if dependency in _SQL_FILES and dependency not in queries:
            _collect_dependencies(dependency, queries)
    queries[name] = sql
    return queries


def build_statement(name: str) -> str:
    """Build a job's reference query, including its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _collect_dependencies(name, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
