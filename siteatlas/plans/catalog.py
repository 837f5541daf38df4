"""Registry of named queries and their equivalent SQL statements."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from siteatlas.plans import (
    files,
    geometry,
    layers,
    maps,
    models,
    network,
    proximity,
    quality,
    readings,
    reports,
    snapshots,
    streams,
    tables,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    reports,
    tables,
    files,
    snapshots,
    geometry,
    layers,
    maps,
    quality,
    readings,
    network,
    proximity,
    models,
    streams,
)


def named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_statement(query: Query) -> str | None:
    """Return the equivalent DuckDB statement for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
