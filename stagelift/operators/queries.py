"""Named queries that each apply one operator to a dataset directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stagelift.functions.text import has_nul, without_nul
from stagelift.functions.times import (
    MAX_FUTURE_DAYS,
    add_fixed_days,
    is_too_far_ahead,
    reset_future_date,
    time_literal,
    utc_day_start,
)
from stagelift.leads import (
    DOCUMENTS,
    LEAD_RULES,
    MEETING_DATE_RULE,
    STAGING,
    TARGET,
    TEXT_COLUMNS,
)
from stagelift.operators import nul
from stagelift.operators.counts import row_count
from stagelift.operators.dates import (
    DateRule,
    backfill_dates,
    count_matched,
    get_latest_per_key,
    filter_not_null,
)
from stagelift.sources.dataset import DATASET_CLOCK, Dataset
from stagelift.sources.statements import run_sql

# Pre-aggregate leads so that a path shared by many leads contributes few rows to the join.
LEADS_WITH_DOCUMENTS_BY_AGENCY = """
    WITH recent AS (
        SELECT agency_id, pdf_url, count(*) AS leads
        FROM IDENTIFIER(:leads)
        WHERE meeting_date >= :since
        GROUP BY agency_id, pdf_url
    ),
    paths AS (SELECT DISTINCT uploaded_gcs_path AS path FROM IDENTIFIER(:documents))
    SELECT agency_id, sum(leads) AS leads, sum(if(path IS NULL, 0, leads)) AS with_document
    FROM recent LEFT JOIN paths ON pdf_url = path
    GROUP BY agency_id
"""


def scan_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged leads without transforming them."""
    return Dataset(spark, data_dir).read(STAGING)


def count_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the leads in the staging table."""
    return row_count(Dataset(spark, data_dir).read(STAGING), "total_leads")


def count_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the leads in the target table."""
    return row_count(Dataset(spark, data_dir).read(TARGET), "total_leads")


def dated_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged leads with a non-null meeting date."""
    staged = Dataset(spark, data_dir).read(STAGING)
    return filter_not_null(staged, "meeting_date").select("uuid", "meeting_date")


def conform_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the staged leads to the target schema without repairing them."""
    dataset = Dataset(spark, data_dir)
    return LEAD_RULES.widen(dataset.read(STAGING), dataset.table(TARGET).schema)


def sql_over_named_tables(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Count loaded leads with ``meeting_date >= since`` per agency, in total and with a document."""
    dataset = Dataset(spark, data_dir)
    tables = {"leads": dataset.path(TARGET), "documents": dataset.path(DOCUMENTS)}
    return run_sql(spark, LEADS_WITH_DOCUMENTS_BY_AGENCY, tables, {"since": since})


def latest_document_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest date for each document path."""
    documents = Dataset(spark, data_dir).read(DOCUMENTS)
    return get_latest_per_key(documents, ["uploaded_gcs_path"], "pdf_date")


def reset_future_dates(
    spark: SparkSession, data_dir: str, as_of: datetime = DATASET_CLOCK
) -> DataFrame:
    """Return each document row with the adjusted date a lead would receive and a reset flag."""
    pdf_date = col("pdf_date")
    documents = Dataset(spark, data_dir).read(DOCUMENTS)
    return documents.select(
        "uploaded_gcs_path",
        pdf_date,
        reset_future_date(pdf_date, as_of).alias("adjusted_date"),
        is_too_far_ahead(pdf_date, as_of).alias("was_reset"),
    )


def count_matched_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged leads with both a document and a date, before and after the date backfill."""
    dataset = Dataset(spark, data_dir)
    return count_matched(
        dataset.read(STAGING), dataset.read(DOCUMENTS), MEETING_DATE_RULE
    )


def date_orders_from_shipments(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2000, 1, 1, 12)
) -> DataFrame:
    """Apply the date backfill to another schema: set each order's date from its latest shipment."""
    dataset = Dataset(spark, data_dir)
    rule = DateRule(
        "o_orderkey", "o_orderdate", source_key="l_orderkey", source_date="l_shipdate"
    )
    return backfill_dates(dataset.read("orders"), dataset.read("lineitem"), rule, as_of)


def stamp_run_clock(
    spark: SparkSession, data_dir: str, as_of: datetime = DATASET_CLOCK
) -> DataFrame:
    """Return each staged lead with the ``as_of`` timestamp used throughout the run."""
    return (
        Dataset(spark, data_dir)
        .read(STAGING)
        .select("uuid", time_literal(as_of).alias("as_of"))
    )


def document_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document date with the timestamp exactly 28 * 24 hours later."""
    documents = Dataset(spark, data_dir).read(DOCUMENTS)
    return documents.select(
        "pdf_date", add_fixed_days("pdf_date", MAX_FUTURE_DAYS).alias("horizon")
    )


def document_day_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document date with the start of its UTC day."""
    documents = Dataset(spark, data_dir).read(DOCUMENTS)
    return documents.select("pdf_date", utc_day_start("pdf_date").alias("day_start"))


def nul_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged cells containing U+0000, per text column and in total."""
    return nul.nul_profile(Dataset(spark, data_dir).read(STAGING), TEXT_COLUMNS)


def nul_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all cells containing U+0000 to determine whether staging needs cleaning."""
    return nul_profile(spark, data_dir).select("dirty_cells")


def flag_dirty_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag staged leads whose notes contain U+0000. The flag is null if the notes are null."""
    staged = Dataset(spark, data_dir).read(STAGING)
    return staged.select("uuid", has_nul("other_notes").alias("has_nul"))


def clean_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged lead's stakeholders and notes with U+0000 removed."""
    cleaned_columns = [
        without_nul(name).alias(name) for name in ("stakeholders", "other_notes")
    ]
    return Dataset(spark, data_dir).read(STAGING).select("uuid", *cleaned_columns)
