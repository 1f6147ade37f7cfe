"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<name>.sql`` file beside the job modules in this folder computes the same result as the
query of that name, over the tables registered as views under their own
names. The tests compare the Spark jobs with them.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files(__package__)
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
