"""Discovery of the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans import (
    audits,
    dashboard,
    estimates,
    lake,
    learning,
    prices,
    products,
    reviews,
    sales,
    stores,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    lake,
    warehouse,
    sales,
    dashboard,
    audits,
    stores,
    products,
    prices,
    reviews,
    streams,
    estimates,
    learning,
)


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public DataFrame-returning functions, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and function.__annotations__.get("return") is DataFrame
        and not name.startswith("_")
    }
