"""Helpers for comparing Spark results with DuckDB results or Python values, ignoring row order."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id, xxhash64


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timezone-aware timestamps in UTC."""
    return _cast_timestamps_to_utc(df.toArrow()).to_pylist()


def read_table_records(folder: str | Path, table_name: str) -> list[dict]:
    """Read a table from a dataset folder without using Spark."""
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def count_row_occurrences(rows: DataFrame | Iterable[tuple | dict]) -> Counter:
    """Count the occurrences of each row, rounding floats to nine decimal places."""
    if isinstance(rows, DataFrame):
        rows = collect_records(rows)
    values = (row.values() if isinstance(row, dict) else row for row in rows)
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in values
    )


def assert_same_rows(actual, expected) -> None:
    actual = count_row_occurrences(actual)
    expected = count_row_occurrences(expected)
    unexpected = actual - expected
    missing = expected - actual
    assert not (unexpected or missing), (
        f"{unexpected.total()} unexpected rows, such as {list(unexpected)[:3]}; "
        f"{missing.total()} missing rows, such as {list(missing)[:3]}"
    )


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    row_hash = xxhash64(*df.columns)
    row_counts = Counter(
        partition_id
        for partition_id, _ in df.select(spark_partition_id(), row_hash).collect()
    )
    return max(row_counts.values()) / row_counts.total()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_duckdb(sql: str, folder: str | Path) -> pa.Table:
    """Run ``sql`` in DuckDB, with each table in the dataset folder registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return _cast_timestamps_to_utc(connection.sql(sql).to_arrow_table())


def assert_matches_sql(df: DataFrame, sql: str, folder: str | Path) -> None:
    """Assert that the column names, types and rows of ``df`` match DuckDB's result for ``sql``."""
    actual = _cast_timestamps_to_utc(df.toArrow())
    expected = run_duckdb(sql, folder)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def _cast_timestamps_to_utc(table: pa.Table) -> pa.Table:
    utc_type = pa.timestamp("us", "UTC")
    fields = [
        (f.name, utc_type if getattr(f.type, "tz", None) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))
