"""Reference SQL (DuckDB dialect) stating what some queries return, over the raw tables by name.

Each file is a complete statement over the raw source tables registered as
views under their own names. The test suite runs it next to the Spark query
and compares the results.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of one query."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
