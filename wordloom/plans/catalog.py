"""Catalog of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wordloom.plans import (
    archives,
    evaluation,
    indexing,
    learning,
    search_log,
    searching,
    statistics,
)

_QUERY_MODULES = (
    indexing,
    archives,
    searching,
    statistics,
    search_log,
    evaluation,
    learning,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public ``(spark, data_dir)`` query functions, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
