"""Reference SQL queries for cross-checking job results with DuckDB.

Each ``sql/**/<name>.sql`` file next to the jobs holds one query over the input tables. An optional first
line, ``-- uses: a, b AS c``, lists other query files to include as CTEs. An ``AS`` alias is also visible
to the files listed after it, so one query can run on the result of another.
"""

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def statement_files() -> dict[str, Path]:
    """Return the SQL file paths, keyed by query name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def _resolve_query_dependencies(name: str) -> dict[str, str]:
    """Return the SQL of a query and its transitive dependencies, keyed by name in dependency order."""
    sql = statement_files()[name].read_text(encoding="utf-8")
    ctes = {}
    if sql.startswith(_USES_DIRECTIVE):
        header, _, sql = sql.partition("\n")
        for dependency in header.removeprefix(_USES_DIRECTIVE).split(","):
            source, _, alias = dependency.strip().partition(" AS ")
            ctes |= _resolve_query_dependencies(source)
            if alias:
                ctes[alias] = f"SELECT * FROM {source}\n"
    return ctes | {name: sql}


def build_statement(name: str) -> str:
    """Build the full SQL statement for a query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_query_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
