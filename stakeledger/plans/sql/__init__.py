"""Reference SQL of the jobs whose result SQL can state.

One ``.sql`` file per job, named after it, written for DuckDB over the same
tables registered as views under their table names.  The tests compare each
job with its SQL.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
