"""Reference SQL for jobs whose result SQL can state: ``<job>.sql`` beside this module.

Each file is a query over views named after the tables (``contact_snapshot``,
``contact_mirror``...).  It is written for DuckDB and serves as an
independent statement of what the job returns, so tests can compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(job: str) -> str:
    """Text of the reference SQL of ``job``."""
    return resources.files("tablesync.plans").joinpath("sql", f"{job}.sql").read_text(encoding="utf-8")


def jobs_with_sql() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("tablesync.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
