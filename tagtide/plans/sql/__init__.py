"""Reference implementations of the plans in DuckDB SQL, over views named after the stored tables.

``<plan>.sql`` is written for clarity and shares no logic with the Spark code. The files in ``shared`` define CTEs
used by several statements, such as the decoded posts. A file declares its dependencies on its first line.
"""

from importlib.resources import files

_DEPENDENCY_PREFIX = "-- needs:"


def names() -> list[str]:
    """Return the sorted names of the plans that have a SQL statement."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load a plan's SQL statement, including its dependencies."""
    return prepend_dependencies(
        (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    )


def prepend_dependencies(query: str) -> str:
    """Prepend a query's direct and transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        first_line = sql.lstrip().partition("\n")[0]
        if first_line.startswith(_DEPENDENCY_PREFIX):
            for name in first_line.removeprefix(_DEPENDENCY_PREFIX).split():
                definition = (files(__name__) / "shared" / f"{name}.sql").read_text(
                    encoding="utf-8"
                )
                collect_dependencies(definition)
                ctes.setdefault(name, definition)

    collect_dependencies(query)
    if not ctes:
        return query
    definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{query})"
