"""Streaming ingestion of leads and extractor messages."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stagelift.errors import CountMismatchError
from stagelift.functions.times import resolve_as_of
from stagelift.leads import LEAD_RULES
from stagelift.operators.dates import get_latest_per_key
from stagelift.operators.prefilter import prefilter_by_keys
from stagelift.operators.repair import LoadRules
from stagelift.operators.versions import get_latest_versions
from stagelift.session import session_settings
from stagelift.sources.scratch import cached, materialize
from stagelift.sources.summaries import SummaryTable
from stagelift.sources.tables import Table
from stagelift.sources.versioned import VersionedTable
from stagelift.streaming.batches import MicroBatch, StreamOptions, aggregate_into

log = logging.getLogger(__name__)

# Keep unbounded streaming state on disk in RocksDB, and checkpoint only its changelog.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class BatchReport:
    """Input and output row counts for one micro-batch of a streaming promotion."""

    batch: int
    rows_read: int
    rows_appended: int


def promote_stream(
    staged: DataFrame,
    documents: Table,
    target: VersionedTable,
    options: StreamOptions,
    as_of: datetime | None = None,
    rules: LoadRules = LEAD_RULES,
    on_batch: Callable[[BatchReport], None] | None = None,
    fixed_documents: bool = False,
) -> StreamingQuery:
    """Repair incoming leads and append them to ``target`` exactly once.

    ``as_of`` defaults to each batch's processing time. A batch is committed only if its input and
    output row counts match. With ``fixed_documents``, the latest document dates are computed once
    at startup. Otherwise ``documents`` is reread for every batch, so prefer a materialized table
    of latest dates to the raw uploads.
    """
    if fixed_documents:
        latest_dates_df = get_latest_per_key(
            documents.read(), [rules.dates.source_key], rules.dates.source_date
        )
        latest_dates_df = materialize(latest_dates_df, "latest-dates")

    def write_batch(batch: MicroBatch) -> None:
        if not (marker := batch.note_for(target)):
            return
        with cached(batch.rows) as batch_df:
            rows_read = batch_df.count()
            documents_df = latest_dates_df if fixed_documents else documents.read()
            repaired_df = rules.repair(batch_df, documents_df, resolve_as_of(as_of))
            folder = target.write_folder(rules.widen(repaired_df, target.schema))
        report = BatchReport(
            batch.number, rows_read, target.read_folders([folder]).count()
        )
        if report.rows_read != report.rows_appended:
            raise CountMismatchError(
                f"A batch for {target.name} does not add up: {report}"
            )
        target.publish(add=[folder], note=marker)
        log.info("Promoted to %s: %s", target, report)
        if on_batch:
            on_batch(report)

    return options.start(staged, write_batch)


def keep_current_leads(
    staged: DataFrame, path: str, options: StreamOptions
) -> StreamingQuery:
    """Upsert the cleaned leads into the :func:`current_leads` table at ``path``."""
    VersionedTable.open_or_create(staged.sparkSession, path, staged.schema)
    return aggregate_into(
        LEAD_RULES.clean(staged), current_leads(staged.sparkSession, path), options
    )


def current_leads(spark: SparkSession, path: str) -> SummaryTable:
    """Open the table of each lead's latest version. Late-arriving older versions are ignored."""
    parts = VersionedTable(spark, path)
    return SummaryTable(
        parts, lambda df: get_latest_versions(df, "uuid", "modified_at")
    )


def land_messages_once(
    messages: DataFrame, path: str, options: StreamOptions
) -> StreamingQuery:
    """Append messages to the table at ``path``, deduplicating arbitrarily late redeliveries.

    The state store tracks the message IDs seen so far. The table is only scanned if a stream with
    a different checkpoint has written to it, since those IDs are missing from this stream's state.
    """
    target = VersionedTable.open_or_create(messages.sparkSession, path, messages.schema)

    def write_batch(batch: MicroBatch) -> None:
        marker = batch.note_for(target)
        if not marker:
            # Already committed, but the batch must be consumed to add its IDs to the state store.
            batch.rows.count()
        elif target.version().notes.keys() <= {batch.writer}:
            target.append(batch.rows, marker)
        else:
            with cached(batch.rows) as batch_df:
                existing_ids_df = prefilter_by_keys(
                    target.read().select("message_id"), batch_df, ["message_id"]
                )
                target.append(
                    batch_df.join(existing_ids_df, "message_id", "anti"), marker
                )

    with session_settings(messages.sparkSession, _ROCKSDB_STATE_SETTINGS):
        return options.start(messages.dropDuplicates(["message_id"]), write_batch)
