"""DuckDB statements stating what several jobs return, kept beside the jobs.

Each ``<job>.sql`` file is a query over the stored tables, registered as
views under their table names, with the job's default parameters.  The
tests run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
