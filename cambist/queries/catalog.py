"""Catalog for looking up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cambist.queries import (
    conversion,
    databases,
    estimates,
    ingestion,
    rate_analysis,
    rate_table,
    raw_files,
    revenue,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    raw_files,
    rate_table,
    conversion,
    databases,
    revenue,
    rate_analysis,
    streams,
    estimates,
)


def all_queries() -> dict[str, Query]:
    """Map each query's name to its function."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
