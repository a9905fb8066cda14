"""Catalog of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starloom.queries import (
    audits,
    csv_orders,
    customers,
    editorial,
    incremental,
    models,
    revenue,
    services,
    star,
    steps,
    streams,
)

_TOPIC_MODULES = (
    star,
    csv_orders,
    services,
    incremental,
    audits,
    revenue,
    customers,
    editorial,
    streams,
    models,
    steps,
)


@dataclass(frozen=True)
class Query:
    """A query function with its description and, where one exists, its DuckDB SQL equivalent."""

    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    sql: str | None


def discover_queries() -> dict[str, Query]:
    """Return a Query for each public function defined in the topic modules, keyed by name."""
    return {
        name: Query(
            function,
            inspect.getdoc(function),
            getattr(module, f"{name.upper()}_SQL", None),
        )
        for module in _TOPIC_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
