"""Helpers for adding columns to DataFrames with arbitrary existing column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, make_valid_utf8


def sanitize_utf8(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns with the same names.

    The struct goes through a generator so it is evaluated once, even if a later filter uses a field.
    """
    fields = inline(array(struct))
    field_names = {name.lower() for name in df.select(fields).columns}
    other_columns = (name for name in df.columns if name.lower() not in field_names)
    return df.select(
        *(f"`{name.replace('`', '``')}`" for name in other_columns), fields
    )
