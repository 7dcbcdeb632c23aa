"""Detect and remove NUL characters (U+0000), which many downstream systems reject.

Expressions over all text columns are written as SQL, which needs one JVM call where the Column API
needs dozens.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from stagelift.functions.text import without_nul
from stagelift.operators.conform import text_columns


def strip_nul(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Remove every U+0000 from ``columns``, which defaults to all string columns."""
    columns = text_columns(df.schema) if columns is None else columns
    return df.withColumns({name: without_nul(name) for name in columns})


def dirty_cells(columns: Sequence[str]) -> Column:
    """Count the ``columns`` in each row that contain U+0000. The result is never null."""
    return expr(
        " + ".join(["0", *(f"if({_contains_nul_sql(name)}, 1, 0)" for name in columns)])
    )


def nul_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of counts: ``<column>_bad`` per column, ``dirty_cells`` and ``dirty_rows``.

    Uses a single scan. A cell with multiple NULs counts once, and an empty table yields zeros.
    """
    flag_columns = [f"`{name}_bad`" for name in columns]
    flagged = df.selectExpr(
        *(f"{_contains_nul_sql(name)} AS `{name}_bad`" for name in columns)
    )
    return flagged.selectExpr(
        *(f"count_if({flag}) AS {flag}" for flag in flag_columns),
        " + ".join(f"count_if({flag})" for flag in flag_columns) + " AS dirty_cells",
        f"count_if({' OR '.join(flag_columns)}) AS dirty_rows",
    )


def count_rows_and_nuls(
    df: DataFrame, columns: Sequence[str]
) -> tuple[int, dict[str, int]]:
    """Return the row count and per-column counts of cells containing U+0000, in a single scan."""
    row_count, *nul_counts = df.agg(count("*"), *_nul_count_exprs(columns)).first()
    return row_count, dict(zip(columns, nul_counts, strict=True))


def _nul_count_exprs(columns: Sequence[str]) -> list[Column]:
    return [
        expr(f"count_if({_contains_nul_sql(name)}) AS `{name}`") for name in columns
    ]


def _contains_nul_sql(name: str) -> str:
    return f"contains(`{name}`, chr(0))"
