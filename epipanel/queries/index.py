"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from epipanel.queries import (
    checks,
    cleaning,
    comparisons,
    feeds,
    metrics,
    models,
    profiling,
    reports,
    streams,
    updates,
)

QUERY_MODULES = (
    feeds,
    cleaning,
    metrics,
    comparisons,
    checks,
    profiling,
    reports,
    updates,
    streams,
    models,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules by name, in pipeline order."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
