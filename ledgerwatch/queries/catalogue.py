"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.queries import (
    detection,
    estimates,
    export,
    features,
    feed,
    ledger,
    reports,
    reviews,
    streams,
    uploads,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    export,
    ledger,
    features,
    detection,
    reports,
    estimates,
    reviews,
    feed,
    streams,
    uploads,
)


def discover_queries(*modules: ModuleType) -> list[Query]:
    """Return the public functions defined in the given query modules."""
    return [
        function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
    ]


QUERIES = {query.__name__: query for query in discover_queries(*MODULES)}
