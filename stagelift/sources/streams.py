"""Streaming source for Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stagelift.sources.files import Location


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or the existing and new files in a directory.

    If ``schema`` is omitted, it is inferred from the existing files. ``files_per_batch`` splits a
    backlog into multiple micro-batches; it does not limit the total number of files read.
    """
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    location = Location(spark, path)
    if location.is_file():
        # The file source only accepts directories and globs, so match the file with a glob.
        parent_dir, _, file_name = location.absolute().rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    return reader.parquet(path)
