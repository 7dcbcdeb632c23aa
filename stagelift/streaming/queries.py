"""Named queries that run a streaming job over a dataset's tables and return its output table."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stagelift.leads import DOCUMENTS, FEED, RUN_LOG, STAGING, TARGET
from stagelift.sources.dataset import DATASET_CLOCK, Dataset
from stagelift.sources.scratch import scratch_path
from stagelift.sources.tables import Table
from stagelift.sources.versioned import VersionedTable
from stagelift.streaming.batches import StreamOptions
from stagelift.streaming.documents import (
    dated_leads,
    document_summaries,
    keep_document_summaries,
    stream_lead_date_updates,
)
from stagelift.streaming.leads import (
    current_leads,
    keep_current_leads,
    land_messages_once,
    promote_stream,
)
from stagelift.streaming.monitors import (
    arrival_bursts,
    keep_arrival_bursts,
    keep_nul_figures,
    keep_run_progress,
    run_progress,
    classify_run_states,
)


def stream_promote_leads(
    spark: SparkSession, data_dir: str, as_of: datetime = DATASET_CLOCK
) -> DataFrame:
    """Promote the staged leads as a stream and return the target table."""
    dataset = Dataset(spark, data_dir)
    leads = dataset.stream(STAGING)
    documents = dataset.table(DOCUMENTS)
    target = dataset.copy(TARGET)
    options = _scratch_options(spark)
    query = promote_stream(
        leads, documents, target, options, as_of, fixed_documents=True
    )
    query.awaitTermination()
    return target.read()


def stream_current_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned version of each streamed lead."""
    return _run_stream_to_table(
        keep_current_leads, Dataset(spark, data_dir).stream(STAGING), current_leads
    )


def stream_feed_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed extractor messages, deduplicated by message ID."""
    return _run_stream_to_table(
        land_messages_once, Dataset(spark, data_dir).stream(FEED)
    )


def stream_latest_document_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's latest date after streaming all uploads."""
    uploads = Dataset(spark, data_dir).stream(DOCUMENTS)
    return _run_stream_to_table(keep_document_summaries, uploads, document_summaries)


def stream_late_document_dates(
    spark: SparkSession, data_dir: str, as_of: datetime = DATASET_CLOCK
) -> DataFrame:
    """Return the streamed leads with meeting dates updated from the streamed documents."""
    dataset = Dataset(spark, data_dir)
    leads = dataset.stream(STAGING).select("uuid", "pdf_url", "meeting_date")
    leads_path = scratch_path(spark, "leads")
    dates_path = scratch_path(spark, "document_dates")
    options = _scratch_options(spark)
    query = stream_lead_date_updates(
        leads, dataset.stream(DOCUMENTS), leads_path, dates_path, options
    )
    query.awaitTermination()
    return dated_leads(spark, leads_path, dates_path, as_of).read()


def stream_nul_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return NUL (U+0000) metrics for the streamed leads over sliding 24-hour windows."""
    return _run_stream_to_table(
        keep_nul_figures, Dataset(spark, data_dir).stream(STAGING)
    )


def stream_arrival_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each agency's streamed leads into bursts."""
    leads = Dataset(spark, data_dir).stream(STAGING)
    return _run_stream_to_table(keep_arrival_bursts, leads, arrival_bursts)


def stream_run_states(
    spark: SparkSession, data_dir: str, as_of: datetime = DATASET_CLOCK
) -> DataFrame:
    """Classify each run in the streamed log as finished, failed, stalled or running."""
    events = Dataset(spark, data_dir).stream(RUN_LOG)
    return classify_run_states(
        _run_stream_to_table(keep_run_progress, events, run_progress), as_of
    )


def _scratch_options(spark: SparkSession) -> StreamOptions:
    return StreamOptions(checkpoint=scratch_path(spark, "stream_checkpoint"))


def _run_stream_to_table(
    job: Callable[[DataFrame, str, StreamOptions], StreamingQuery],
    stream_df: DataFrame,
    open_table: Callable[[SparkSession, str], Table] = VersionedTable,
) -> DataFrame:
    """Run ``job`` on all available input, writing to a scratch table, and return its rows."""
    spark = stream_df.sparkSession
    path = scratch_path(spark, job.__name__)
    job(stream_df, path, _scratch_options(spark)).awaitTermination()
    return open_table(spark, path).read()
