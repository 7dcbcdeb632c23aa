"""Conform a DataFrame to the schema of a wider target table."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructType

from stagelift.errors import SchemaMismatchError


def require_columns(
    available: Sequence[str], required: Iterable[str], dataset_name: str
) -> None:
    """Raise if a required column is missing. ``dataset_name`` is used in the error message."""
    if missing := [name for name in required if name not in available]:
        raise SchemaMismatchError(f"{dataset_name} lack the columns {missing}")


def text_columns(schema: StructType) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [field.name for field in schema if isinstance(field.dataType, StringType)]


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    source_cols: Sequence[str],
    constants: Mapping[str, Any],
) -> DataFrame:
    """Reorder and cast ``df`` to match ``schema``, like an INSERT with a column list.

    ``source_cols`` are copied by name, ``constants`` are added as literals, and all other target
    columns are null. Fails fast if a listed column is missing from the source or the target.
    """
    require_columns(df.columns, source_cols, "The rows to load")
    require_columns(schema.names, [*source_cols, *constants], "The target's rows")
    literal_cols = {
        field.name: lit(constants.get(field.name)).cast(field.dataType)
        for field in schema
        if field.name not in source_cols
    }
    return df.withColumns(literal_cols).to(schema)
