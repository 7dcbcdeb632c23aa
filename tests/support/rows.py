"""Helpers for building small test tables."""

from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, raise_error, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from stagelift.leads import STAGING_COLUMNS, TARGET_COLUMNS, TARGET_CONSTANTS
from stagelift.sources.dataset import DATASET_CLOCK

MICROSECOND = timedelta(microseconds=1)
CLOCK = DATASET_CLOCK
TODAY = CLOCK.replace(hour=0)
HORIZON = CLOCK + timedelta(days=28)

DOCUMENT_SCHEMA = StructType(
    [
        StructField("uploaded_gcs_path", StringType()),
        StructField("pdf_date", TimestampType()),
        StructField("uploaded_at", TimestampType()),
    ]
)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def staged(**overrides) -> dict:
    """Build a staging row, defaulting unspecified columns to null."""
    return {**dict.fromkeys(STAGING_COLUMNS), **overrides}


def make_target_row(**overrides) -> dict:
    """Build a target row with the defaults that a promotion would write."""
    return {**dict.fromkeys(TARGET_COLUMNS), **TARGET_CONSTANTS, **overrides}


def to_arrow_table(rows: Iterable[tuple | dict], schema: StructType | str) -> pa.Table:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: StructType | str
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema))


def inject_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame that raises an error when evaluated, simulating a cluster failure."""
    return df.where(raise_error(concat(lit("broken "), spark_partition_id())).isNull())


def write_parquet_files(folder: Path, table: pa.Table, files: int = 1) -> str:
    """Append the table to a folder as ``files`` Parquet files and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    start_index = len(list(folder.iterdir()))
    rows_per_file = -(-table.num_rows // files)
    for i in range(files):
        pq.write_table(
            table.slice(i * rows_per_file, rows_per_file),
            folder / f"{start_index + i}.parquet",
        )
    return str(folder)
