"""Discovery of the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.queries import (
    books,
    estimates,
    ledger,
    mapped,
    quality,
    receivables,
    reports,
    steps,
    uploads,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    reports,
    books,
    mapped,
    uploads,
    quality,
    ledger,
    receivables,
    estimates,
    steps,
)


def get_builtin_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
