"""A summary table of each document's latest date, updated incrementally from new uploads.

It has the two columns a promotion reads from the documents table, so it can replace that table and
avoid a full scan of the uploads on every run.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, when
from pyspark.sql.types import StructType

from stagelift.operators.dates import get_latest_per_key, filter_not_null
from stagelift.operators.versions import is_older
from stagelift.plans.promotion import PromotionReport, promote
from stagelift.sources.summaries import SummaryTable
from stagelift.sources.tables import Table
from stagelift.sources.versioned import ProgressMarker, VersionedTable

_PATH, _DATE = "uploaded_gcs_path", "pdf_date"


def open_document_dates(spark: SparkSession, path: str) -> SummaryTable:
    """Open the table at ``path``, creating an empty one if it does not exist."""
    schema = StructType().add(_PATH, "string").add(_DATE, "timestamp")
    backing_table = VersionedTable.open_or_create(spark, path, schema)
    return SummaryTable(
        backing_table, lambda df: get_latest_per_key(df, [_PATH], _DATE)
    )


def merge_uploads(
    document_dates: SummaryTable,
    uploads_df: DataFrame,
    marker: ProgressMarker | None = None,
) -> None:
    """Merge a batch of uploads, keeping the latest date per path. The merge is idempotent."""
    document_dates.append(
        filter_not_null(uploads_df, _PATH).select(_PATH, _DATE), marker
    )


def promote_after_uploads(
    staging: Table,
    uploads_df: DataFrame,
    document_dates: SummaryTable,
    target: Table,
    as_of: datetime | None = None,
) -> PromotionReport:
    """Merge the new uploads, then run a promotion against all stored document dates.

    A failed run can be retried with the same uploads.
    """
    merge_uploads(document_dates, uploads_df)
    # Pass the backing table: a promotion computes the max date itself, only for the paths it needs.
    return promote(staging, document_dates.parts, target, as_of)


def describe_merge(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Label each row of ``after_df`` with its merge action: ``inserted``, ``raised`` or ``kept``."""
    previous_dates_df = before_df.select(_PATH, struct(_DATE).alias("_before"))
    action = (
        when(isnull("_before"), "inserted")
        .when(is_older(col("_before")[_DATE], col(_DATE)), "raised")
        .otherwise("kept")
    )
    return after_df.join(previous_dates_df, _PATH, "left").select(
        _PATH, _DATE, action.alias("action")
    )
