"""Named queries that run a job on scratch copies of a dataset and return its output."""

import uuid
from dataclasses import asdict
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import StructType

from stagelift.events import RUN_LOG_COLUMNS, create_run_log_listener
from stagelift.functions.times import time_literal
from stagelift.leads import (
    AGENCIES,
    DOCUMENTS,
    FEED,
    RUN_LOG,
    STAGING,
    STAGING_SCHEMA,
    TARGET,
)
from stagelift.plans.document_dates import (
    describe_merge,
    merge_uploads,
    open_document_dates,
)
from stagelift.plans.intake import (
    BAD_MESSAGE_COLUMNS,
    validate_and_route_leads,
    load_feed,
    release_quarantined,
)
from stagelift.plans.loads import (
    append_and_deactivate,
    append_missing,
    append_staged,
    undo_append,
    upsert_staged,
)
from stagelift.plans.maintenance import (
    HISTORY_COLUMNS,
    compact_leads,
    rebuild_history,
    resync_dates,
)
from stagelift.plans.promotion import Promotion, promote
from stagelift.plans.publishing import export_active_csv, publish_by_month
from stagelift.plans.repairs import backfill_table, relink_urls, repair_nul
from stagelift.plans.resumable import ResumablePromotion
from stagelift.plans.status import STATUS_COLUMNS, table_status
from stagelift.sources.catalog import CatalogTable
from stagelift.sources.dataset import DATASET_CLOCK, Dataset
from stagelift.sources.records import records_to_dataframe
from stagelift.sources.scratch import scratch_path
from stagelift.sources.versioned import VersionedTable


def promote_leads(
    spark: SparkSession, data_dir: str, as_of: datetime = DATASET_CLOCK
) -> DataFrame:
    """Run a full promotion and return the target table."""
    dataset = Dataset(spark, data_dir)
    target = dataset.copy(TARGET)
    promote(dataset.copy(STAGING), dataset.table(DOCUMENTS), target, as_of)
    return target.read()


def promote_run_report(
    spark: SparkSession, data_dir: str, as_of: datetime = DATASET_CLOCK
) -> DataFrame:
    """Run a full promotion and return its row counts, NUL counts and reconciliation verdict."""
    dataset = Dataset(spark, data_dir)
    report = promote(
        dataset.copy(STAGING), dataset.table(DOCUMENTS), dataset.copy(TARGET), as_of
    )
    schema = (
        "staged bigint, dirty_cells bigint, cleaned boolean, dirty_cells_after bigint, "
        "target_before bigint, target_after bigint, added bigint, verdict string, "
        "staging_left bigint"
    )
    return records_to_dataframe(spark, [report.to_dict()], schema)


def promotion_step_log(
    spark: SparkSession, data_dir: str, as_of: datetime = DATASET_CLOCK
) -> DataFrame:
    """Run a full promotion and return its run log, with the count for each step."""
    dataset = Dataset(spark, data_dir)
    run_log = dataset.new_table(RUN_LOG, StructType.fromDDL(RUN_LOG_COLUMNS))
    tables = dataset.copy(STAGING), dataset.table(DOCUMENTS), dataset.copy(TARGET)
    Promotion(*tables, listeners=[create_run_log_listener(run_log)]).run(as_of)
    return run_log.read().select("step", "level", "row_count", "error_text")


def promote_resume_after_stop(
    spark: SparkSession, data_dir: str, as_of: datetime = DATASET_CLOCK
) -> DataFrame:
    """Stop a promotion after its append, resume from table paths alone, and return the target."""
    dataset = Dataset(spark, data_dir)
    staging = dataset.copy(STAGING)
    documents = dataset.table(DOCUMENTS)
    target = dataset.copy(TARGET)
    ResumablePromotion(staging, documents, target).load(as_of)
    staging = VersionedTable(spark, staging.name)
    target = VersionedTable(spark, target.name)
    ResumablePromotion(staging, documents, target).run()
    return target.read()


def staging_status(
    spark: SparkSession,
    data_dir: str,
    tables: tuple[str, ...] = (STAGING, "absent_leads"),
    as_of: datetime = DATASET_CLOCK,
) -> DataFrame:
    """Return the health status and lead count for each of ``tables``."""
    dataset = Dataset(spark, data_dir)
    statuses = [
        {**asdict(table_status(dataset.table(name), as_of)), "table_name": name}
        for name in tables
    ]
    return records_to_dataframe(spark, statuses, STATUS_COLUMNS)


def backfill_meeting_dates(
    spark: SparkSession, data_dir: str, as_of: datetime = DATASET_CLOCK
) -> DataFrame:
    """Backfill each lead's meeting date from its latest document and return the staging table."""
    dataset = Dataset(spark, data_dir)
    staging = dataset.copy(STAGING)
    backfill_table(staging, dataset.table(DOCUMENTS), as_of)
    return staging.read()


def relink_unmatched_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace near-match URLs with their document paths and return the staging table."""
    dataset = Dataset(spark, data_dir)
    staging = dataset.copy(STAGING)
    relink_urls(staging, dataset.table(DOCUMENTS))
    return staging.read()


def repair_nul_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip U+0000 from the staging table in place and return the result."""
    staging = Dataset(spark, data_dir).copy(STAGING)
    repair_nul(staging)
    return staging.read()


def nul_repair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of staging cells containing U+0000 before and after cleaning."""
    report = repair_nul(Dataset(spark, data_dir).copy(STAGING))
    schema = "dirty_cells bigint, cleaned boolean, dirty_cells_after bigint"
    return records_to_dataframe(spark, [report.to_dict()], schema)


def truncate_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate a catalog copy of staging and return before/after row counts and column count."""
    path = scratch_path(spark, STAGING)
    table_name = f"{STAGING}_{uuid.uuid4().hex}"
    Dataset(spark, data_dir).read(STAGING).write.saveAsTable(
        table_name, "parquet", path=path
    )
    try:
        staging = CatalogTable(spark, table_name)
        counts = {"rows_before": staging.count()}
        staging.truncate()
    finally:
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": table_name})
    truncated_df = spark.read.parquet(path)
    counts |= {
        "rows_after": truncated_df.count(),
        "columns_after": len(truncated_df.columns),
    }
    return records_to_dataframe(
        spark, [counts], "rows_before bigint, rows_after bigint, columns_after int"
    )


def append_staging_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append staged leads without repairing them and return the target table."""
    dataset = Dataset(spark, data_dir)
    target = dataset.copy(TARGET)
    append_staged(dataset.table(STAGING), target)
    return target.read()


def append_missing_only(
    spark: SparkSession, data_dir: str, as_of: datetime = DATASET_CLOCK
) -> DataFrame:
    """Append the repaired staged leads that are not yet loaded and return the target table."""
    dataset = Dataset(spark, data_dir)
    target = dataset.copy(TARGET)
    append_missing(dataset.table(STAGING), dataset.table(DOCUMENTS), target, as_of)
    return target.read()


def undo_partial_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back an append by deleting target rows that are still staged, and return the target."""
    dataset = Dataset(spark, data_dir)
    target = dataset.copy(TARGET)
    undo_append(dataset.table(STAGING), target)
    return target.read()


def upsert_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged leads by uuid and return the target table."""
    dataset = Dataset(spark, data_dir)
    target = dataset.copy(TARGET)
    upsert_staged(
        dataset.table(STAGING),
        target,
        dataset.new_table("leads_without_uuid", STAGING_SCHEMA),
    )
    return target.read()


def deactivate_superseded_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append staged leads, deactivate superseded versions and return the target table."""
    dataset = Dataset(spark, data_dir)
    target = dataset.copy(TARGET)
    append_and_deactivate(dataset.table(STAGING), target)
    return target.read()


def compact_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the target table, keeping the latest row per lead, and return the result."""
    target = Dataset(spark, data_dir).copy(TARGET)
    compact_leads(target)
    return target.read()


def resync_target_dates(
    spark: SparkSession, data_dir: str, as_of: datetime = DATASET_CLOCK
) -> DataFrame:
    """Refresh the dates of leads whose document was re-registered and return the target table."""
    dataset = Dataset(spark, data_dir)
    target = dataset.copy(TARGET)
    resync_dates(target, dataset.table(DOCUMENTS), as_of)
    return target.read()


def lead_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the history of each lead's standardised status and project value."""
    dataset = Dataset(spark, data_dir)
    history = dataset.new_table("lead_history", StructType.fromDDL(HISTORY_COLUMNS))
    rebuild_history(dataset.table(STAGING), dataset.table(TARGET), history)
    return history.read()


def merge_new_document_dates(
    spark: SparkSession, data_dir: str, new_since: datetime = datetime(2025, 2, 1)
) -> DataFrame:
    """Merge uploads from ``new_since`` onwards into the document dates and return the result."""
    uploads_df = Dataset(spark, data_dir).read(DOCUMENTS)
    is_new = col("uploaded_at") >= time_literal(new_since)
    dates_table = open_document_dates(spark, scratch_path(spark, "document_dates"))
    merge_uploads(dates_table, uploads_df.where(~is_new | isnull("uploaded_at")))
    before_df = dates_table.read()
    merge_uploads(dates_table, uploads_df.where(is_new))
    return describe_merge(before_df, dates_table.read())


def load_feed_into_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the extractor feed and return each message with its outcome and staged lead."""
    dataset = Dataset(spark, data_dir)
    quarantine = dataset.new_table(
        "bad_messages", StructType.fromDDL(BAD_MESSAGE_COLUMNS)
    )
    return load_feed(
        dataset.read(FEED),
        dataset.copy(STAGING),
        quarantine,
        scratch_path(spark, "inbox"),
    )


def validate_and_quarantine(
    spark: SparkSession, data_dir: str, as_of: datetime = DATASET_CLOCK
) -> DataFrame:
    """Repair and validate staged leads, returning each as accepted or quarantined with reasons."""
    accepted, quarantine = _gate_staging(Dataset(spark, data_dir), as_of)
    results_df = (
        accepted.read().withColumn("reasons", lit("")).unionByName(quarantine.read())
    )
    is_accepted = (col("reasons") == "").alias("accepted")
    return results_df.select(
        "uuid", "agency_id", "meeting_date", "reasons", is_accepted
    )


def release_quarantined_leads(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DATASET_CLOCK,
    later: timedelta = timedelta(days=28),
) -> DataFrame:
    """Return leads that are quarantined at ``as_of`` but pass validation at ``as_of + later``."""
    dataset = Dataset(spark, data_dir)
    accepted, quarantine = _gate_staging(dataset, as_of)
    released = dataset.new_table("released_leads", accepted.schema)
    documents = dataset.table(DOCUMENTS)
    agencies = dataset.table(AGENCIES)
    release_quarantined(quarantine, documents, agencies, released, as_of + later)
    return released.read()


def publish_target_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the target table partitioned by meeting month and return the manifest."""
    dataset = Dataset(spark, data_dir)
    leads_df = dataset.read(TARGET)
    return publish_by_month(
        leads_df, dataset.new_table("leads_by_month", leads_df.schema)
    )


def export_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export active leads to CSV and return the rows read back from the export."""
    return export_active_csv(
        Dataset(spark, data_dir).read(TARGET), scratch_path(spark, "csv")
    )


def _gate_staging(
    dataset: Dataset, as_of: datetime
) -> tuple[VersionedTable, VersionedTable]:
    """Validate staged leads and route them to new accepted and quarantine tables."""
    staging = dataset.table(STAGING)
    schema = staging.schema
    accepted = dataset.new_table("accepted_leads", schema)
    quarantine = dataset.new_table(
        "quarantined_leads", StructType([*schema]).add("reasons", "string")
    )
    validate_and_route_leads(
        staging,
        dataset.table(DOCUMENTS),
        dataset.table(AGENCIES),
        accepted,
        quarantine,
        as_of,
    )
    return accepted, quarantine
