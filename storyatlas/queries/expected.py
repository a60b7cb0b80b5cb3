"""DuckDB reference SQL for the expected query results, written independently of the Spark plans.

Each file in ``sql/`` contains one ``SELECT`` and is named after its result. It can reference the
input tables and, by name, the results of other files.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_sql_names() -> list[str]:
    """Return the sorted names of all SQL files, without the extension."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def resolve_dependencies(statement: str) -> dict[str, str]:
    """Return a statement's direct and transitive dependencies as a name-to-SQL mapping in topological order."""
    known_names = set(list_sql_names())
    dependencies = {}

    def visit(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in known_names and name not in dependencies:
                body = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
                visit(body)
                dependencies[name] = body

    visit(statement)
    return dependencies


def with_dependency_ctes(statement: str) -> str:
    """Make a statement self-contained by prepending its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})"
        for name, body in resolve_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM ({statement})"


def build_expected_sql(name: str) -> str:
    """Build the self-contained statement for the named SQL file."""
    return with_dependency_ctes(f"SELECT * FROM {name}")
