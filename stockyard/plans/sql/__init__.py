"""Plain-SQL statements of what several reports return, for checking them.

Each ``<name>.sql`` states the result of the report job of the same name with its
default parameters, written against the domain tables as views (correlated
subqueries and lateral joins, deliberately unlike the DataFrame plans). The test
suite runs them on DuckDB and compares the results with the Spark jobs.
"""
from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the reports that have an SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The SQL statement for report ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
