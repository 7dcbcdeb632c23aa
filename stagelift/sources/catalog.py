"""Tables registered in the Spark catalog."""

import re
import uuid

from pyspark.sql import DataFrame

from stagelift.errors import (
    StageliftError,
    ConcurrentModificationError,
    UnsupportedRewriteError,
)
from stagelift.session import session_settings
from stagelift.sources.files import Location
from stagelift.sources.scratch import shared_folder
from stagelift.sources.tables import Snapshot, Table

REWRITABLE_FORMATS = ("parquet", "orc")

_STATIC_OVERWRITE_SETTINGS = {"spark.sql.sources.partitionOverwriteMode": "static"}
_NO_WRITE_OPTIONS = re.compile(r"(\[path=[^,]*\])?")


class CatalogTable(Table):
    """A table identified by ``[catalog.][database.]table``.

    All tables support reads and appends. Parquet and ORC tables can also be rewritten in place
    with ``INSERT OVERWRITE`` from a temporary copy, provided no files were added or removed since
    the snapshot. The check and the overwrite are not atomic, so concurrent writers must pause
    while they run. If the copy's files are compatible with the table, they are moved into place
    to avoid a second write.
    """

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def snapshot(self) -> Snapshot:
        df = self.read()
        return Snapshot(df, frozenset(df.inputFiles()))

    def append(self, rows: DataFrame) -> None:
        self._fitted(rows).write.insertInto(self.name)

    def replace(self, snapshot: Snapshot, rows: DataFrame) -> None:
        self.require_rewritable()
        # Unlike scratch data, this copy must survive an application failure.
        temp_dir = (
            Location(self.spark, shared_folder(self.spark))
            / f"rewrite-{uuid.uuid4().hex}"
        )
        table_dir = self._folder_for_files_of(temp_dir)
        partition_cols = self._partition_columns() if table_dir else []
        self._fitted(rows).write.partitionBy(partition_cols).parquet(str(temp_dir))
        temp_df = self.spark.read.schema(self.schema).parquet(str(temp_dir))
        if self.snapshot().version != snapshot.version:
            temp_dir.remove()
            raise ConcurrentModificationError(
                f"{self.name} was written to since it was read"
            )
        try:
            with session_settings(self.spark, _STATIC_OVERWRITE_SETTINGS):
                (temp_df.limit(0) if table_dir else temp_df).write.insertInto(
                    self.name, overwrite=True
                )
        except Exception as error:
            raise StageliftError(
                f"Rewriting {self.name} failed. Its rows are in {temp_dir}"
            ) from error
        if table_dir:
            try:
                self._move_in(temp_dir, table_dir, partition_cols)
            except Exception as error:
                recovery_hint = f"The rows not yet in {table_dir} are in {temp_dir}"
                raise StageliftError(
                    f"Rewriting {self.name} failed. {recovery_hint}"
                ) from error
        temp_dir.remove()

    def require_rewritable(self) -> None:
        metadata = dict(self._description())
        if metadata.get("Provider", "").lower() not in REWRITABLE_FORMATS:
            raise UnsupportedRewriteError(f"{self.name} is not a Parquet or ORC table")
        if "# Partition Information" in metadata and metadata.get("Type") != "MANAGED":
            raise UnsupportedRewriteError(
                f"{self.name} may have partitions that the catalog lacks"
            )

    def _description(self) -> list[tuple[str, str]]:
        df = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name)", args={"name": self.name}
        )
        return [(row.col_name, row.data_type) for row in df.collect()]

    def _partition_columns(self) -> list[str]:
        columns = self.spark.catalog.listColumns(self.name)
        return [column.name for column in columns if column.isPartition]

    def _folder_for_files_of(self, temp_dir: Location) -> Location | None:
        """Return the table directory if plain Parquet files can be moved there from ``temp_dir``.

        Only an insert applies bucketing, write options and CHAR/VARCHAR length constraints.
        """
        description = self._description()
        metadata = dict(description)
        if (
            metadata["Provider"].lower() != "parquet"
            or "Num Buckets" in metadata
            or not _NO_WRITE_OPTIONS.fullmatch(metadata.get("Storage Properties", ""))
            or any("char(" in value for _, value in description)
        ):
            return None
        table_dir = Location(self.spark, metadata["Location"])
        return table_dir if temp_dir.can_move_to(table_dir) else None

    def _move_in(
        self, temp_dir: Location, table_dir: Location, partition_cols: list[str]
    ) -> None:
        """Move data files into the truncated table, inserting any that cannot be moved."""
        names = [
            name
            for name in temp_dir.children()
            if "=" in name or name.endswith(".parquet")
        ]
        try:
            unmoved = [
                str(temp_dir / name)
                for name in names
                if not (temp_dir / name).move_to(table_dir / name)
            ]
        finally:
            if partition_cols:
                self.spark.catalog.recoverPartitions(self.name)
        # Even an empty insert refreshes Spark's caches and the table's size statistics.
        reader = self.spark.read.schema(self.schema).option("basePath", str(temp_dir))
        reader.parquet(*unmoved).write.insertInto(self.name)
