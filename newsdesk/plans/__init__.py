"""End-to-end jobs. Each module groups the jobs of one workload.

Some jobs have a plain SQL statement of the same result beside their code,
``<job name>.sql``, written for DuckDB over the input tables registered as
views under their table names. The test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def read_sql(name: str) -> str:
    """The SQL statement stored beside the jobs as ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def sql_names() -> list[str]:
    """Names of all stored SQL statements."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
