"""Named queries, each of which runs one report on a dataset directory."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stagelift.leads import (
    AGENCIES,
    DOCUMENTS,
    LEAD_RULES,
    MEETING_DATE_RULE,
    RUN_LOG,
    STAGING,
    TARGET,
)
from stagelift.operators.dates import replay_dates
from stagelift.reports import (
    dating,
    estimates,
    identities,
    overlap,
    projects,
    quality,
    runs,
)
from stagelift.sources.dataset import DATASET_CLOCK, Dataset


def date_change_preview(
    spark: SparkSession, data_dir: str, as_of: datetime = DATASET_CLOCK
) -> DataFrame:
    """Preview the date update for each staged lead, with the reason for the result."""
    dataset = Dataset(spark, data_dir)
    return dating.preview_date_changes(
        dataset.read(STAGING), dataset.read(DOCUMENTS), as_of
    )


def masked_document_dates(
    spark: SparkSession, data_dir: str, as_of: datetime = DATASET_CLOCK
) -> DataFrame:
    """Find documents where a far-future date masks a valid one."""
    dataset = Dataset(spark, data_dir)
    return dating.find_masked_documents(
        dataset.read(DOCUMENTS), dataset.read(STAGING), as_of
    )


def horizon_sensitivity(
    spark: SparkSession, data_dir: str, as_of: datetime = DATASET_CLOCK
) -> DataFrame:
    """Count staged leads whose date would reset to today under limits other than 28 days."""
    dataset = Dataset(spark, data_dir)
    return dating.count_resets_by_limit(
        dataset.read(STAGING), dataset.read(DOCUMENTS), as_of
    )


def unmatched_lead_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain why staged leads have no matching document and suggest the likely path."""
    dataset = Dataset(spark, data_dir)
    return dating.explain_unmatched(dataset.read(STAGING), dataset.read(DOCUMENTS))


def documents_without_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that no staged or loaded lead references."""
    dataset = Dataset(spark, data_dir)
    return dating.find_unreferenced_documents(
        dataset.read(DOCUMENTS), _read_all_leads(dataset)
    )


def document_date_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each document's latest date across uploads."""
    return dating.build_date_history(Dataset(spark, data_dir).read(DOCUMENTS))


def meeting_dates_as_of_creation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each loaded lead's meeting date from the documents known at its creation time."""
    dataset = Dataset(spark, data_dir)
    leads_df = dataset.read(TARGET).select(
        "uuid", "created_at", "meeting_date", "pdf_url"
    )
    replayed_df = replay_dates(
        leads_df,
        dataset.read(DOCUMENTS),
        MEETING_DATE_RULE,
        clock="created_at",
        recorded_at="uploaded_at",
    )
    return replayed_df.drop("pdf_url").withColumnRenamed("known_rows", "known_uploads")


def nul_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every staging or target cell that contains U+0000."""
    return _report_on_staging_and_target(
        Dataset(spark, data_dir), lambda df: quality.find_nul_cells(df, "uuid")
    )


def nul_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged IDs and URLs that collide once U+0000 is stripped."""
    staged_df = Dataset(spark, data_dir).read(STAGING)
    return quality.find_nul_collisions(staged_df, ["uuid", "pdf_url", "agency_id"])


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile staging and target columns: missing values, cardinality, length and time range."""
    return _report_on_staging_and_target(
        Dataset(spark, data_dir), quality.profile_columns
    )


def agency_quality_scorecard(
    spark: SparkSession, data_dir: str, as_of: datetime = DATASET_CLOCK
) -> DataFrame:
    """Summarize data quality issues in each agency's staged leads."""
    dataset = Dataset(spark, data_dir)
    return quality.agency_scorecard(
        dataset.read(STAGING), dataset.read(DOCUMENTS), as_of
    )


def staging_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sector, status and agency distributions between staging and the target."""
    dataset = Dataset(spark, data_dir)
    columns = ["sector", "status_standardized", "agency_id"]
    return quality.category_drift(dataset.read(STAGING), dataset.read(TARGET), columns)


def staging_backlog_by_day(
    spark: SparkSession, data_dir: str, as_of: datetime = DATASET_CLOCK
) -> DataFrame:
    """Report the staging backlog by age, with the projected target size after each day."""
    dataset = Dataset(spark, data_dir)
    return quality.backlog_by_day(dataset.read(STAGING), dataset.read(TARGET), as_of)


def reconcile_content(
    spark: SparkSession, data_dir: str, as_of: datetime = DATASET_CLOCK
) -> DataFrame:
    """Count repaired staged rows present, missing or duplicated in the target, per agency."""
    dataset = Dataset(spark, data_dir)
    return overlap.reconcile_by_agency(
        *map(dataset.read, (STAGING, DOCUMENTS, TARGET)), as_of
    )


def staged_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field-level differences between staged leads and their loaded versions."""
    dataset = Dataset(spark, data_dir)
    return overlap.find_field_changes(dataset.read(STAGING), dataset.read(TARGET))


def target_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate leads in the target, whether exact copies or conflicting versions."""
    return overlap.find_duplicate_leads(Dataset(spark, data_dir).read(TARGET))


def reconcile_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each logged run grew its target by exactly the staged row count."""
    return runs.reconcile_runs(Dataset(spark, data_dir).read(RUN_LOG))


def run_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect external writes and likely duplicate appends between consecutive logged runs."""
    return runs.audit_run_sequence(Dataset(spark, data_dir).read(RUN_LOG))


def run_step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report durations and failure counts per step across all logged runs."""
    return runs.step_durations(Dataset(spark, data_dir).read(RUN_LOG))


def target_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize run outcomes per target, including the runs since staging was last drained."""
    return runs.health_by_target(Dataset(spark, data_dir).read(RUN_LOG))


def upcoming_meetings(
    spark: SparkSession, data_dir: str, as_of: datetime = DATASET_CLOCK
) -> DataFrame:
    """Return each agency's next three meetings, using the staged leads' corrected dates."""
    dataset = Dataset(spark, data_dir)
    repaired_df = LEAD_RULES.repair(
        dataset.read(STAGING), dataset.read(DOCUMENTS), as_of
    )
    return projects.next_meetings(repaired_df, as_of)


def project_value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the project values of active leads by sector and status, with subtotals."""
    return projects.value_by_sector_and_status(
        _read_active_leads(Dataset(spark, data_dir))
    )


def company_lead_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active leads and agencies that mention each company."""
    return projects.leads_by_company(_read_active_leads(Dataset(spark, data_dir)))


def timeline_date_ranges(
    spark: SparkSession, data_dir: str, as_of: datetime = DATASET_CLOCK
) -> DataFrame:
    """Convert each staged lead's timeline to a date range based on its corrected meeting date."""
    dataset = Dataset(spark, data_dir)
    return projects.lead_date_ranges(
        dataset.read(STAGING), dataset.read(DOCUMENTS), as_of
    )


def agency_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged and loaded leads per agency, including all descendant agencies."""
    dataset = Dataset(spark, data_dir)
    agencies_df = dataset.read(AGENCIES)
    return projects.roll_up_leads_by_agency(
        agencies_df, dataset.read(STAGING), dataset.read(TARGET)
    )


def recover_agency_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an agency for staged leads without a known agency ID by matching on name."""
    dataset = Dataset(spark, data_dir)
    return identities.suggest_agencies(dataset.read(STAGING), dataset.read(AGENCIES))


def lead_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster staged and loaded leads that describe the same public project."""
    return identities.cluster_projects(_read_all_leads(Dataset(spark, data_dir)))


def resolve_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each company name variant in staged and loaded leads to its canonical company."""
    return identities.resolve_companies(_read_all_leads(Dataset(spark, data_dir)))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the target's distinct lead and document counts after promotion."""
    return estimates.distinct_keys_by_month(_read_all_leads(Dataset(spark, data_dir)))


def approx_days_ahead_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the days from upload to document date, to assess the 28-day limit."""
    return estimates.days_ahead_quantiles(Dataset(spark, data_dir).read(DOCUMENTS))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find document paths, lead URLs and agencies that make up at least 1% of their column."""
    dataset = Dataset(spark, data_dir)
    paths_df = estimates.frequent_values(dataset.read(DOCUMENTS), ["uploaded_gcs_path"])
    return paths_df.union(
        estimates.frequent_values(dataset.read(STAGING), ["pdf_url", "agency_id"])
    )


def approx_already_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify definitely new staged UUIDs using only a persisted Bloom filter of the target."""
    dataset = Dataset(spark, data_dir)
    bloom_filter_df = estimates.build_uuid_bloom_filter(dataset.read(TARGET))
    bloom_filter_table = dataset.new_table(
        "loaded_uuid_summary", bloom_filter_df.schema
    )
    bloom_filter_table.append(bloom_filter_df)
    return estimates.probe_uuid_bloom_filter(
        dataset.read(STAGING), bloom_filter_table.read()
    )


def _read_all_leads(dataset: Dataset) -> DataFrame:
    return dataset.read(STAGING).unionByName(
        dataset.read(TARGET), allowMissingColumns=True
    )


def _read_active_leads(dataset: Dataset) -> DataFrame:
    return dataset.read(TARGET).where("is_active")


def _report_on_staging_and_target(
    dataset: Dataset, report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    staging_report_df, target_report_df = (
        report(dataset.read(table_name)).select(
            lit(table_name).alias("table_name"), "*"
        )
        for table_name in (STAGING, TARGET)
    )
    return staging_report_df.union(target_report_df)
