"""Reference SQL implementations of the jobs, in DuckDB's dialect.

Each query is stored next to its job as ``<job>.sql``, and the tests compare their results. The
queries favour readability over scalability. A ``-- uses: a, b`` directive includes shared CTEs
from this directory.
"""

import re
from pathlib import Path

_RELATIONS_DIR = Path(__file__).parent


def build_job_sql(job_name: str) -> str:
    """Build a job's self-contained SQL query, which reads views named after the input tables."""
    (path,) = _RELATIONS_DIR.parent.rglob(f"{job_name}.sql")
    return prepend_shared_ctes(path.read_text())


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that a query uses, in dependency order."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for name in dependencies.split(", "):
                definition = (_RELATIONS_DIR / f"{name}.sql").read_text()
                collect_ctes(definition)
                ctes.setdefault(name, definition)

    collect_ctes(query)
    prefix = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {prefix}\nSELECT * FROM (\n{query}\n)" if ctes else query
