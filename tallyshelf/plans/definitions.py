"""Reference SQL definitions of the queries, written for clarity rather than scale.

The statements in the `sql` directories run in DuckDB over views named after the raw tables, and the tests validate
the Spark queries against them. A statement declares its dependencies on its first line as `-- uses: a, b`.
"""

import re
from importlib import resources

_SQL_FILES = {
    file.name.removesuffix(".sql"): file
    for package in ("tallyshelf.plans", "tallyshelf.streaming")
    for file in (resources.files(package) / "sql").iterdir()
}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def read_statement(name: str) -> str:
    """Read the SQL text of the named definition."""
    return _SQL_FILES[name].read_text(encoding="utf-8")


def is_defined(name: str) -> bool:
    """Return whether `name` has a SQL definition. Estimates and trained models have none."""
    return name in _SQL_FILES


def resolve_dependencies(sql: str) -> dict[str, str]:
    """Return the transitive dependencies of `sql` as a name-to-SQL mapping in topological order."""
    dependencies = {}
    for line in _USES_PATTERN.findall(sql):
        for name in line.split(", "):
            dependencies |= {
                **resolve_dependencies(read_statement(name)),
                name: read_statement(name),
            }
    return dependencies


def inline_dependencies(sql: str) -> str:
    """Inline a statement's dependencies as CTEs, so that it requires only the raw tables."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{text})"
        for name, text in resolve_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def build_definition_sql(name: str) -> str:
    """Build the complete reference SQL for a query, including its dependencies."""
    return inline_dependencies(read_statement(name))
