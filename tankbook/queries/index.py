"""Look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tankbook.queries import (
    anomalies,
    estimates,
    forecasts,
    inventory,
    invoices,
    quality,
    reports,
    rollups,
    runs,
)
from tankbook.sources.books import SourceTablesOrPath

_MODULES = [
    invoices,
    rollups,
    inventory,
    anomalies,
    forecasts,
    reports,
    quality,
    estimates,
    runs,
]


def all_queries() -> dict[str, Callable[[SparkSession, SourceTablesOrPath], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
