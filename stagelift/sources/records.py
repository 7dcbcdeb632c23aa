"""Conversion of a small set of job report records to a DataFrame."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType


def records_to_dataframe(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame with one row per record, ignoring keys that are not in ``schema_ddl``.

    The rows are embedded in the query plan as literals, so reading them starts no Python worker.
    """
    schema = StructType.fromDDL(schema_ddl)
    row_exprs = [
        struct(*(lit(record[name]) for name in schema.names)).cast(schema)
        for record in records
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*row_exprs)))
