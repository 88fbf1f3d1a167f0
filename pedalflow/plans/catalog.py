"""Discovery of named jobs and their equivalent SQL queries."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from pedalflow.plans import (
    dayparts,
    demand,
    estimates,
    loads,
    models,
    popularity,
    quality,
    riders,
    routes,
    stations,
    streams,
)

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    riders,
    demand,
    dayparts,
    popularity,
    routes,
    stations,
    quality,
    estimates,
    models,
    loads,
    streams,
)
_SQL = resources.files(__package__) / "sql"


def jobs() -> dict[str, Job]:
    """Return the public functions of this package's job modules, keyed by name."""
    return {
        name: job
        for module in _MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def equivalent_sql() -> dict[str, str]:
    """Return an equivalent DuckDB query over the same tables for each deterministic job."""
    return {name: with_shared_views(query) for name, query in _read_sql(_SQL).items()}


def with_shared_views(query: str) -> str:
    """Make a query self-contained by prepending the ``sql/shared`` views it depends on as CTEs."""
    views, ctes = _read_sql(_SQL / "shared"), {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in views and name not in ctes:
                collect_dependencies(views[name])
                ctes[name] = f"{name} AS (\n{views[name]})"

    collect_dependencies(query)
    cte_sql = ",\n".join(ctes.values())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query})" if ctes else query


def _read_sql(folder) -> dict[str, str]:
    sql_files = sorted(
        (f for f in folder.iterdir() if f.name.endswith(".sql")), key=lambda f: f.name
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }
