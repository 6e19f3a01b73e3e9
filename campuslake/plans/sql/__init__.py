"""DuckDB statements stating what some jobs return, used to test them.

Each ``<job>.sql`` file beside this one reads the input tables under their
own names and returns exactly the rows and columns of the job it is named
after, at the default reporting moment.
"""

from __future__ import annotations

from importlib import resources


def statement_names() -> list[str]:
    """Names of the jobs that have a statement."""
    files = resources.files(__name__).iterdir()
    return sorted(f.name[: -len(".sql")] for f in files if f.name.endswith(".sql"))


def statement(name: str) -> str:
    """The statement for job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
