"""Reference SQL definitions of the results, stored in ``.sql`` files next to the Spark code.

They target DuckDB, query views named after the feeds, and favour clarity over scale. The tests
validate the Spark jobs against them. A file declares its dependencies in a ``-- uses:`` line.
"""

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent
USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_sql_definitions() -> dict[str, Path]:
    """Return a mapping from definition name to SQL file path."""
    return {path.stem: path for path in sorted(PACKAGE_DIR.rglob("*.sql"))}


def load_reference_sql(name: str) -> str:
    """Load the definition ``name`` as a self-contained SQL statement."""
    return prepend_dependency_ctes(find_sql_definitions()[name].read_text())


def prepend_dependency_ctes(statement: str) -> str:
    """Prepend a statement's direct and transitive dependencies as common table expressions."""
    sql_paths = find_sql_definitions()
    dependencies = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\w+", " ".join(USES_PATTERN.findall(sql))):
            if name not in dependencies:
                body = sql_paths[name].read_text()
                collect_dependencies(body)
                dependencies[name] = body

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"
