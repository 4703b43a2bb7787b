"""Look up the ready-to-run queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.queries import (
    analysis,
    feed,
    loading,
    mining,
    quality,
    reports,
    streams,
    upkeep,
    warehouse,
)

QUERY_MODULES = (
    feed,
    loading,
    warehouse,
    upkeep,
    reports,
    quality,
    analysis,
    streams,
    mining,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
