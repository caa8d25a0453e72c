"""Reference SQL definitions that the tests compare job results against.

Each definition lives in the `sql` folder of its job's package. It targets DuckDB, favours clarity
over speed, and reads the input tables by name. A "-- uses: a, b" directive declares dependencies on
other definitions. A "-- insert: a" directive inlines that definition in full, so its table
references resolve to any redefinitions in the enclosing SQL.
"""

import re
from pathlib import Path

SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the query's direct and transitive dependencies in topological order."""
    direct_deps = re.findall(
        r"\w+", " ".join(re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE))
    )
    all_deps = [
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(SQL_FILES[name].read_text()), name)
    ]
    return list(dict.fromkeys(all_deps))


def inline_dependencies(sql: str) -> str:
    """Prepend dependencies as CTEs and expand inserts, so the query reads only input tables."""
    ctes = ",\n".join(
        f"{name} AS (\n{SQL_FILES[name].read_text()})"
        for name in _resolve_dependencies(sql)
    )
    query = f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql
    return re.sub(
        r"(?m)^ *-- insert: (\w+)$", lambda match: get_job_sql(match[1]), query
    )


def get_job_sql(name: str) -> str:
    """Return the standalone reference SQL for the named job."""
    return inline_dependencies(SQL_FILES[name].read_text())
