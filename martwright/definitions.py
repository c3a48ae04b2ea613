"""Reference SQL definitions that the tests use to validate the Spark jobs.

Each definition lives in the ``sql`` directory of the package that computes the result. It targets
DuckDB views named after the raw tables and favours clarity over performance. Dependencies on
other definitions are declared in a ``-- uses:`` line.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_definition(name: str) -> str:
    """Load the named definition as a self-contained query."""
    return resolve_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))


def resolve_dependencies(query: str) -> str:
    """Return the query with its transitive dependencies prepended as CTEs."""
    dependencies: dict[str, str] = {}
    _collect_dependencies(query, dependencies)
    if not dependencies:
        return query
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def _collect_dependencies(query: str, dependencies: dict[str, str]) -> None:
    for line in _USES_PATTERN.findall(query):
        for name in line.split(", "):
            if name not in dependencies:
                sql = _SQL_FILES[name].read_text(encoding="utf-8")
                _collect_dependencies(sql, dependencies)
                dependencies[name] = sql
