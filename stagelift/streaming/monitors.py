"""Streaming metrics for monitoring the promotion pipeline."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from stagelift.events import ERROR, Step
from stagelift.functions.text import has_text, without_nul
from stagelift.functions.times import (
    floor_div,
    to_micros,
    micros_between,
    resolve_as_of,
    time_literal,
)
from stagelift.leads import TEXT_COLUMNS
from stagelift.operators.nul import dirty_cells
from stagelift.sources.summaries import SummaryTable
from stagelift.sources.versioned import VersionedTable
from stagelift.streaming.batches import MicroBatch, StreamOptions, aggregate_into

BURST_GAP = timedelta(minutes=30)
STALL_TIMEOUT = timedelta(hours=1)


def keep_nul_figures(
    staged: DataFrame, path: str, options: StreamOptions
) -> StreamingQuery:
    """Maintain counts of leads with NULs at ``path``, in 24-hour UTC windows sliding by 6 hours."""
    metrics_df = (
        staged.select("modified_at", dirty_cells(TEXT_COLUMNS).alias("cells"))
        .groupBy(
            window("modified_at", "24 hours", "6 hours")["start"].alias("period_start")
        )
        .agg(
            count("*").alias("leads"),
            F.sum("cells").alias("dirty_cells"),
            count_if(col("cells") > 0).alias("dirty_leads"),
        )
    )
    table = VersionedTable.open_or_create(staged.sparkSession, path, metrics_df.schema)

    def write_batch(batch: MicroBatch) -> None:
        table.replace(table.snapshot(), batch.rows)

    # At four rows per day, the result is small enough to keep in state and overwrite every batch.
    return options.start(metrics_df, write_batch, output_mode="complete")


def keep_arrival_bursts(
    staged: DataFrame, path: str, options: StreamOptions, gap: timedelta = BURST_GAP
) -> StreamingQuery:
    """Incrementally update the :func:`arrival_bursts` table at ``path``."""
    arrivals_df = staged.select(
        without_nul("agency_id").alias("agency_id"),
        col("modified_at").alias("first_at"),
        col("modified_at").alias("last_at"),
        lit(1).cast("long").alias("leads"),
    ).where(has_text("agency_id") & isnotnull("first_at"))
    VersionedTable.open_or_create(staged.sparkSession, path, arrivals_df.schema)
    return aggregate_into(
        arrivals_df, arrival_bursts(staged.sparkSession, path, gap), options
    )


def arrival_bursts(
    spark: SparkSession, path: str, gap: timedelta = BURST_GAP
) -> SummaryTable:
    """Open the table of leads sessionized into bursts per agency.

    Inactivity longer than ``gap`` ends a burst. A late-arriving lead can merge two bursts.
    """
    return SummaryTable(
        VersionedTable(spark, path), lambda bursts: merge_bursts(bursts, gap)
    )


def merge_bursts(bursts: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each agency's bursts that overlap or are at most ``gap`` apart."""
    aggregations = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("leads").alias("leads"),
    ]
    # Bursts starting in the same gap-sized time bucket always merge. Pre-aggregate to one row per
    # agency and bucket, so the time range bounds each window partition even for a skewed agency.
    time_bucket = floor_div(unix_micros("first_at"), to_micros(gap))
    bucketed_df = bursts.groupBy("agency_id", time_bucket).agg(*aggregations)
    agency_window = Window.partitionBy("agency_id").orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        agency_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed_df.withColumn(
            "is_new", micros_between(max_previous_end, "first_at") > to_micros(gap)
        )
        .withColumn("burst", count_if("is_new").over(agency_window))
        .groupBy("agency_id", "burst")
        .agg(*aggregations)
        .drop("burst")
    )


def keep_run_progress(
    events: DataFrame, path: str, options: StreamOptions
) -> StreamingQuery:
    """Incrementally update the :func:`run_progress` table at ``path``."""
    progress_df = events.select(
        "run_id",
        col("logged_at").alias("first_event_at"),
        col("logged_at").alias("last_event_at"),
        col("step").alias("last_step"),
        (col("level") == ERROR).alias("failed"),
        (col("step") == int(Step.SETTLE_STAGING)).alias("finished"),
    )
    VersionedTable.open_or_create(events.sparkSession, path, progress_df.schema)
    return aggregate_into(progress_df, run_progress(events.sparkSession, path), options)


def run_progress(spark: SparkSession, path: str) -> SummaryTable:
    """Open the table of progress per promotion run, the input to :func:`classify_run_states`."""

    def aggregate_by_run(df: DataFrame) -> DataFrame:
        max_agg_columns = ("last_event_at", "last_step", "failed", "finished")
        return df.groupBy("run_id").agg(
            F.min("first_event_at").alias("first_event_at"),
            *(F.max(name).alias(name) for name in max_agg_columns),
        )

    return SummaryTable(VersionedTable(spark, path), aggregate_by_run)


def classify_run_states(
    progress_df: DataFrame,
    as_of: datetime | None = None,
    stall_timeout: timedelta = STALL_TIMEOUT,
) -> DataFrame:
    """Derive each run's ``state`` at read time, since no event signals that a run has stalled."""
    state = (
        when(col("failed"), "failed")
        .when(col("finished"), "finished")
        .when(
            col("last_event_at") < time_literal(resolve_as_of(as_of) - stall_timeout),
            "stalled",
        )
        .otherwise("running")
    )
    return progress_df.withColumn("state", state).drop("failed", "finished")
