"""Parameterized execution of user-supplied SQL against named tables."""

import uuid
from collections.abc import Mapping
from contextlib import ExitStack
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stagelift.functions.times import resolve_as_of
from stagelift.sources import open_table


def run_sql(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, str] | None = None,
    values: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a Spark SQL statement with tables and values bound as parameters.

    Use ``IDENTIFIER(:leads)`` to reference ``tables["leads"]``, which is a path or a catalog name,
    and ``:since`` to reference ``values["since"]``. Nothing is interpolated into the SQL string,
    so values need no escaping. Naive datetimes are treated as UTC. An unknown table or column
    raises an error immediately.
    """
    params = {
        name: resolve_as_of(value) if isinstance(value, datetime) else value
        for name, value in (values or {}).items()
    }
    with ExitStack() as stack:
        for param_name, table_name in (tables or {}).items():
            if param_name in params:
                raise ValueError(
                    f"'{param_name}' is given both as a table and as a value"
                )
            view_name = params[param_name] = f"stagelift_{uuid.uuid4().hex}"
            open_table(spark, table_name).read().createTempView(view_name)
            stack.callback(spark.catalog.dropTempView, view_name)
        return spark.sql(statement, args=params)
