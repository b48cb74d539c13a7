"""Job registry, with reference SQL for the jobs that define it.

A job is a public function in the `queries` module of a package in AREAS. Its reference query is `sql/<job>.sql`
next to that module, written for DuckDB over the feed tables. Tests compare job output against these queries.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

AREAS = (
    "extraction",
    "plans",
    "warehouse",
    "quality",
    "features",
    "prediction",
    "streaming",
)

Job = Callable[..., DataFrame]


def get_jobs() -> dict[str, Job]:
    """Return all jobs by name, in area order. Each takes a session, a data directory and optional keyword arguments."""
    modules = [import_module(f"matchmart.{area}.queries") for area in AREAS]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def with_feed_ctes(query: str) -> str:
    """Prepend the shared feed CTEs, such as `matches`, `games` and `fixtures`, to a DuckDB query."""
    cte_file = resources.files("matchmart.sources") / "sql" / "feed_terms.sql"
    return f"{cte_file.read_text()}SELECT * FROM (\n{query})"


def get_expected_sql(job: Job) -> str | None:
    """Return the DuckDB query for the expected output of `job` with default arguments, or None if there is none."""
    sql_file = (
        resources.files(job.__module__.rpartition(".")[0])
        / "sql"
        / f"{job.__name__}.sql"
    )
    return with_feed_ctes(sql_file.read_text()) if sql_file.is_file() else None
