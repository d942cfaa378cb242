"""Registry of predefined queries, used by the CLI to look them up by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fieldtally.plans import (
    columns,
    devices,
    files,
    handles,
    job_runs,
    status,
    tables,
    tasks,
    uploads,
    words,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    job_runs,
    files,
    tables,
    columns,
    uploads,
    words,
    devices,
    handles,
    status,
    tasks,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
