"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridtally.plans import (
    backtests,
    checks,
    ingest,
    markets,
    marts,
    revisions,
    settlement,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query modules' public functions by name, ordered from ingest to market analysis."""
    return {
        name: function
        for module in (ingest, revisions, marts, backtests, settlement, checks, markets)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def describe_queries() -> str:
    """Return one line per query, with its name and the first line of its docstring."""
    return "\n".join(
        f"{name:30}{query.__doc__.splitlines()[0]}"
        for name, query in discover_queries().items()
    )
