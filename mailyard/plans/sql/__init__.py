"""Plain SQL statements of what some jobs return, one file per job.

They state a job's result over the input tables registered as views under
their own names, and serve as independent checks of the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
