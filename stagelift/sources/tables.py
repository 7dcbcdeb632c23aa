"""The table interface used by jobs, and a plain Parquet implementation."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stagelift.errors import SchemaMismatchError, UnsupportedRewriteError


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of a table's rows, identified by ``version``."""

    rows: DataFrame
    version: int | frozenset[str] | None = None


class Table(ABC):
    """Base class for persistent tables.

    A rewrite only affects the rows of its base snapshot, so concurrent appends are never silently
    dropped. New rows are written before old rows are removed, so a failed rewrite loses no data.
    A table's location never changes.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    def __repr__(self) -> str:
        return f"{type(self).__name__}({self.name!r})"

    @abstractmethod
    def snapshot(self) -> Snapshot:
        """Return the current snapshot, including rows written by other applications."""

    @abstractmethod
    def append(self, rows: DataFrame) -> None:
        """Append ``rows``, matching columns by name."""

    @abstractmethod
    def replace(self, snapshot: Snapshot, rows: DataFrame) -> None:
        """Replace the snapshot's rows with ``rows``."""

    @property
    def schema(self) -> StructType:
        return self.read().schema

    def read(self) -> DataFrame:
        return self.snapshot().rows

    def count(self) -> int:
        return self.read().count()

    def truncate(self, snapshot: Snapshot | None = None) -> None:
        """Delete the snapshot's rows (all rows by default), keeping the table and its schema."""
        snapshot = snapshot or self.snapshot()
        self.replace(snapshot, snapshot.rows.limit(0))

    def require_rewritable(self) -> None:
        """Raise if the table cannot be rewritten, so a job can fail before its first write."""

    def _fitted(self, rows: DataFrame) -> DataFrame:
        """Align ``rows`` with this table's column order and types."""
        schema = self.schema
        if mismatched_columns := set(rows.columns) ^ set(schema.names):
            raise SchemaMismatchError(
                f"The rows and {self.name} differ in columns {sorted(mismatched_columns)}"
            )
        return rows.to(schema)


class ParquetFolder(Table):
    """A plain Parquet file or directory. Supports reads and appends, but not rewrites."""

    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark.read.parquet(self.name))

    def append(self, rows: DataFrame) -> None:
        self._fitted(rows).write.mode("append").parquet(self.name)

    def replace(self, snapshot: Snapshot, rows: DataFrame) -> None:
        self.require_rewritable()

    def require_rewritable(self) -> None:
        raise UnsupportedRewriteError(
            f"Overwriting {self.name} would lose its rows on a failure. "
            "Register it in the catalog, or use VersionedTable.clone."
        )
