"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from duskline.queries import (
    accounts,
    alarms,
    audits,
    history,
    loads,
    models,
    reports,
    requests,
    sheets,
    sources,
    stores,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    loads,
    sources,
    stores,
    requests,
    accounts,
    sheets,
    reports,
    audits,
    history,
    alarms,
    streams,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
