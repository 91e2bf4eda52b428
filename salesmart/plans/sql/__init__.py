"""Reference SQL, one file per job, stating in plain SQL what the job returns.

The statements run on DuckDB over views named like the raw tables; the test
suite compares each job's Spark result with its statement.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference statement of a job."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Names of all jobs that have a reference statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
