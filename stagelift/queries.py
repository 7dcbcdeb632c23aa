"""Registry of named queries. Each takes a SparkSession and a directory of Parquet tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stagelift.learning import queries as learning
from stagelift.operators import queries as operators
from stagelift.plans import queries as plans
from stagelift.reports import queries as reports
from stagelift.streaming import queries as streaming


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every package's ``queries`` module, keyed by name."""
    return {
        name: function
        for module in (plans, operators, reports, learning, streaming)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
