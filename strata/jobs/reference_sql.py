"""Reference SQL of the jobs whose result SQL can state exactly.

Each ``sql/<job>.sql`` computes, over the input tables registered as views under their table
names (DuckDB dialect), what the job of the same name returns. The test suite compares every
job with its SQL; they are independent statements of the same result.
"""

from __future__ import annotations

from importlib import resources


def reference_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("strata.jobs").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files("strata.jobs").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
