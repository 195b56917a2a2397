"""Reference SQL statements of what some jobs compute, for checking them.

Each ``<job>.sql`` file states a job's result in plain SQL over the raw
tables registered as views under their names (``listings``, ``calendar``,
``neighbourhood_shapes``, ``landed_files``). The statements are written for
DuckDB and are independent of the Spark implementation: they join and group
the straightforward way, without the plan shortcuts the jobs take.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
