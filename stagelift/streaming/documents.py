"""Streaming jobs that track document uploads and update lead dates, in either arrival order."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from stagelift.functions.times import resolve_as_of
from stagelift.leads import MEETING_DATE_RULE
from stagelift.operators.dates import propose_dates, filter_not_null
from stagelift.plans.document_dates import merge_uploads, open_document_dates
from stagelift.sources.scratch import cached
from stagelift.sources.summaries import SummaryTable
from stagelift.sources.versioned import VersionedTable
from stagelift.streaming.batches import MicroBatch, StreamOptions, aggregate_into

_PATH = "uploaded_gcs_path"


def keep_document_summaries(
    uploads: DataFrame, path: str, options: StreamOptions
) -> StreamingQuery:
    """Incrementally update the :func:`document_summaries` table at ``path``."""
    summaries_df = filter_not_null(uploads, _PATH).select(
        _PATH,
        "pdf_date",
        col("uploaded_at").alias("last_uploaded_at"),
        lit(1).cast("long").alias("uploads"),
    )
    VersionedTable.open_or_create(uploads.sparkSession, path, summaries_df.schema)
    return aggregate_into(
        summaries_df, document_summaries(uploads.sparkSession, path), options
    )


def document_summaries(spark: SparkSession, path: str) -> SummaryTable:
    """Open the table of each document's latest date, last upload time and upload count."""

    def aggregate_by_document(df: DataFrame) -> DataFrame:
        return df.groupBy(_PATH).agg(
            F.max("pdf_date").alias("pdf_date"),
            F.max("last_uploaded_at").alias("last_uploaded_at"),
            F.sum("uploads").alias("uploads"),
        )

    return SummaryTable(VersionedTable(spark, path), aggregate_by_document)


def stream_lead_date_updates(
    leads: DataFrame,
    uploads: DataFrame,
    leads_path: str,
    dates_path: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Write leads and date corrections as they arrive, for :func:`dated_leads` to read.

    A correction is one row per document, regardless of how many leads reference it. A stream-stream
    join is unsuitable because it cannot update rows it has already emitted.
    """
    unmatched_df = leads.withColumn("matched", lit(False))
    leads_table = VersionedTable.open_or_create(
        leads.sparkSession, leads_path, unmatched_df.schema
    )
    dates_table = open_document_dates(leads.sparkSession, dates_path)
    combined_df = unmatched_df.select(struct("*").alias("lead")).unionByName(
        uploads.select(_PATH, "pdf_date"), allowMissingColumns=True
    )

    def write_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            if marker := batch.note_for(dates_table.parts):
                merge_uploads(dates_table, batch_df, marker)
            if marker := batch.note_for(leads_table):
                leads_table.append(
                    filter_not_null(batch_df, "lead").select("lead.*"), marker
                )

    return options.start(combined_df, write_batch)


def dated_leads(
    spark: SparkSession, leads_path: str, dates_path: str, as_of: datetime | None = None
) -> SummaryTable:
    """Open the streamed leads, correcting dates on read. ``matched`` flags a document match."""
    dates_table = open_document_dates(spark, dates_path)

    def apply_date_corrections(leads: DataFrame) -> DataFrame:
        proposed_df = propose_dates(
            leads, dates_table.parts.read(), MEETING_DATE_RULE, resolve_as_of(as_of)
        )
        column_updates = {
            "meeting_date": col("proposal.date"),
            "matched": col("proposal.matched"),
        }
        return proposed_df.withColumns(column_updates).drop("proposal")

    return SummaryTable(VersionedTable(spark, leads_path), apply_date_corrections)
