"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each `<package>/sql/<name>.sql` defines one result over the raw tables, written for clarity rather than
scale. The tests compare the Spark results against these definitions. A statement declares its
dependencies with a `-- uses: first, second` line.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """Load the named SQL definition with its dependencies resolved."""
    return with_dependencies(_SQL_FILES[name].read_text())


def with_dependencies(statement: str) -> str:
    """Prepend a statement's direct and transitive dependencies as common table expressions."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for name in line.split(", "):
                if name not in dependencies:
                    body = _SQL_FILES[name].read_text()
                    collect_dependencies(body)
                    dependencies[name] = body

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)"
