"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from stagelift.errors import StageliftError
from stagelift.session import use_parquet_compression, session_settings
from stagelift.sources.files import Location

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Upstream shuffle files are no longer needed once a DataFrame is materialized.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_app_scratch_dirs: dict[str, str] = {}
_materialized_locations: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise StageliftError(f"Set {CHECKPOINT_DIR} to a folder that all executors share")


def has_scratch_dir(spark: SparkSession) -> bool:
    """Return whether the session has a directory for scratch data."""
    try:
        return bool(shared_folder(spark))
    except StageliftError:
        return False


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch directory, which is deleted on exit."""
    root = shared_folder(spark)
    if root not in _app_scratch_dirs:
        _app_scratch_dirs[root] = str(
            Location(spark, root).make_temporary_folder("stagelift")
        )
    return f"{_app_scratch_dirs[root]}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to shared storage and return a DataFrame backed by the written files.

    This truncates the lineage, survives executor loss, and gives the optimizer the actual size
    instead of an estimate that multiplies with every join.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, prefix)
    with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_locations[materialized_df] = Location(spark, path)
    return materialized_df


def materialize_buckets(
    rows: DataFrame, join_keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Like :func:`materialize`, but bucket by ``join_keys`` so joins on them avoid a shuffle."""
    spark = rows.sparkSession
    path = scratch_path(spark, "buckets")
    name = f"spark_catalog.default.buckets_{uuid.uuid4().hex}"
    # A task sorts its rows by bucket, so it should read no more than one bucket's worth of data.
    min_partitions = max(num_buckets, spark.sparkContext.defaultParallelism)
    split_settings = {"spark.sql.files.minPartitionNum": str(min_partitions)}
    writer = rows.write.bucketBy(num_buckets, *join_keys).sortBy(*join_keys)
    try:
        with use_parquet_compression(spark), session_settings(spark, split_settings):
            writer.saveAsTable(name, "parquet", path=path)
        bucketed_df = spark.table(name)
    finally:
        # Bucketing needs a catalog table. The DataFrame's bucket spec and files survive the drop.
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    _materialized_locations[bucketed_df] = Location(spark, path)
    return bucketed_df


def discard(*dfs: DataFrame) -> None:
    """Delete the files of DataFrames materialized by this module. They must not be read again."""
    for df in dfs:
        _materialized_locations.pop(df).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse and unpersist on exit. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
