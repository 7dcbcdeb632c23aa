"""Incrementally aggregated tables whose write cost depends only on the batch size."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from stagelift.sources.tables import Snapshot, Table
from stagelift.sources.versioned import ProgressMarker, VersionedTable


class SummaryTable(Table):
    """A table that stores per-batch partial aggregates in ``parts`` and merges them on read.

    ``combine`` must give the same result regardless of batching, such as a maximum or sum per key.
    ``plans.maintenance.compact_table`` materializes the merged result to speed up later reads.
    """

    def __init__(
        self, parts: VersionedTable, combine: Callable[[DataFrame], DataFrame]
    ):
        super().__init__(parts.spark, parts.name)
        self.parts, self.combine = parts, combine

    def snapshot(self) -> Snapshot:
        parts_snapshot = self.parts.snapshot()
        return Snapshot(self.combine(parts_snapshot.rows), parts_snapshot.version)

    def append(self, rows: DataFrame, note: ProgressMarker | None = None) -> None:
        self.parts.append(self.combine(rows), note)

    def replace(self, snapshot: Snapshot, rows: DataFrame) -> None:
        self.parts.replace(snapshot, rows)
