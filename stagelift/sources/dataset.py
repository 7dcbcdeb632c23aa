"""Input for the named queries: a directory with one ``<table>.parquet`` per table."""

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stagelift.sources.scratch import scratch_path
from stagelift.sources.streams import stream_parquet
from stagelift.sources.tables import ParquetFolder
from stagelift.sources.versioned import VersionedTable

# Default as-of timestamp for the named queries, fixed so that their results are reproducible.
DATASET_CLOCK = datetime(2025, 3, 3, 12, tzinfo=timezone.utc)


@dataclass(frozen=True)
class Dataset:
    """Read-only access to a dataset directory, with scratch tables for jobs that write."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> ParquetFolder:
        return ParquetFolder(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def stream(self, name: str) -> DataFrame:
        return stream_parquet(self.spark, self.path(name))

    def copy(self, name: str) -> VersionedTable:
        """Create a writable copy of a table in scratch space."""
        return VersionedTable.clone(
            self.spark, scratch_path(self.spark, name), self.path(name)
        )

    def new_table(self, name: str, schema: StructType) -> VersionedTable:
        """Create an empty table in scratch space."""
        return VersionedTable.create(self.spark, scratch_path(self.spark, name), schema)
