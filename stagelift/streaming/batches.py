"""Exactly-once writes for streaming micro-batches."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stagelift.sources.files import Location
from stagelift.sources.summaries import SummaryTable
from stagelift.sources.versioned import ProgressMarker, VersionedTable


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. After a failure, Spark replays it with the same batch ID and rows."""

    rows: DataFrame
    number: int
    query_id: str

    @property
    def writer(self) -> str:
        """The writer ID under which this stream records its progress in a table."""
        return f"stream {self.query_id}"

    def note_for(self, table: VersionedTable) -> ProgressMarker | None:
        """Return this batch's progress marker, or None if it is already committed to ``table``."""
        last_batch_id = table.note(self.writer)
        if last_batch_id is not None and last_batch_id >= self.number:
            return None
        return ProgressMarker(self.writer, self.number, previous=last_batch_id)


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint location and trigger interval for a streaming query.

    Restart a job with the same ``checkpoint`` to resume it. With an ``interval`` such as
    ``"1 minute"``, it runs until stopped; otherwise it processes the available data and terminates.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[MicroBatch], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` for each micro-batch of ``stream_df``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch IDs restart at 0 with a new checkpoint, so use the query ID to disambiguate.
            metadata_file = (
                Location(stream_df.sparkSession, self.checkpoint) / "metadata"
            )
            write_batch(
                MicroBatch(
                    batch_df, batch_id, json.loads(metadata_file.read_text())["id"]
                )
            )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", self.checkpoint).start()


def aggregate_into(
    stream_df: DataFrame, table: SummaryTable, options: StreamOptions
) -> StreamingQuery:
    """Append each micro-batch's partial aggregate. The stream must have the table's columns."""

    def write_batch(batch: MicroBatch) -> None:
        if marker := batch.note_for(table.parts):
            table.append(batch.rows, marker)

    return options.start(stream_df, write_batch)
