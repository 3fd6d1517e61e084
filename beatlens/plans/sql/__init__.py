"""DuckDB reference queries for the jobs, written independently of the Spark code.

The queries refer to the input tables by name, and the tests compare each job's output with its
query's result. Two conventions keep the files short:

* ``-- uses: a, b`` makes the results of ``a.sql`` and ``b.sql`` available as CTEs.
* ``{{step(table)}}`` expands to ``step.sql`` as a subquery, with ``$input`` set to that table.
"""

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent


def list_job_names() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(path.stem for path in SQL_DIR.glob("*.sql"))


def load_statement(name: str) -> str:
    """Load the query for a job or shared table, with its dependencies inlined."""
    return inline_dependencies(_read_sql_file(name))


def inline_dependencies(sql: str) -> str:
    """Make a query self-contained by prepending its dependencies as CTEs."""
    ctes = "".join(
        f"{name} AS MATERIALIZED (\n{query}),\n"
        for name, query in resolve_dependencies(sql).items()
    )
    return f"WITH {ctes}result AS (\n{_expand_macros(sql)})\nSELECT * FROM result"


def resolve_dependencies(sql: str) -> dict[str, str]:
    """Map a query's transitive dependencies to their SQL, in topological order."""
    dependencies: dict[str, str] = {}
    for line in re.findall(r"-- uses: (.*)", _expand_macros(sql)):
        for name in line.split(", "):
            dependencies |= resolve_dependencies(_read_sql_file(name)) | {
                name: _expand_macros(_read_sql_file(name))
            }
    return dependencies


def _expand_macros(sql: str) -> str:
    def render_subquery(match: re.Match) -> str:
        return f"(\n{_expand_macros(_read_sql_file(match[1]).replace('$input', match[2]))})"

    return re.sub(r"\{\{(\w+)\((\w+)\)\}\}", render_subquery, sql)


def _read_sql_file(name: str) -> str:
    job_path = SQL_DIR / f"{name}.sql"
    return (
        job_path if job_path.exists() else SQL_DIR / "shared" / job_path.name
    ).read_text()
