"""Registry of query functions and their SQL statements, keyed by query name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spoolwatch.queries import (
    dashboard,
    fleet,
    gold,
    ingest,
    life,
    sensors,
    series,
    silver,
    streams,
    topic,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingest,
    topic,
    streams,
    silver,
    gold,
    dashboard,
    fleet,
    series,
    sensors,
    life,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def all_statements() -> dict[str, str]:
    """Return the SQL statement for each query that has one, keyed by query name."""
    statements = {
        name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
        for name, query in all_queries().items()
    }
    return {name: statement for name, statement in statements.items() if statement}
