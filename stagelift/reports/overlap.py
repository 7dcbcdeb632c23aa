"""Reports that reconcile staging with the target and detect duplicates in the target."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    inline,
    least,
    lit,
    when,
)

from stagelift.functions.text import has_text
from stagelift.leads import LEAD_RULES, STAGING_COLUMNS, TEXT_COLUMNS
from stagelift.operators.bags import count_occurrences
from stagelift.operators.prefilter import prefilter_by_keys
from stagelift.operators.versions import is_older, get_latest_versions


def reconcile_by_agency(
    leads_df: DataFrame, documents_df: DataFrame, loaded_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Count, per agency, the repaired leads that are present, missing or surplus in the target."""
    repaired_df = LEAD_RULES.repair(leads_df, documents_df, as_of).select(
        *STAGING_COLUMNS
    )
    candidates_df = prefilter_by_keys(
        loaded_df, LEAD_RULES.clean(leads_df), ["uuid", "modified_at"]
    )
    staged_count = col("left_copies")
    loaded_count = col("right_copies")
    matched_count = least(staged_count, loaded_count)
    return (
        count_occurrences(repaired_df, candidates_df)
        .groupBy("agency_id")
        .agg(
            F.sum(staged_count).alias("staged"),
            F.sum(matched_count).alias("present"),
            F.sum(staged_count - matched_count).alias("missing"),
            F.sum(loaded_count - matched_count).alias("surplus"),
        )
    )


def find_field_changes(staged_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Diff each lead's latest staged and loaded versions, returning a row per changed text field.

    ``stale`` is true if the staged version is older, so loading it would restore outdated values.
    """

    def select_latest(leads_df: DataFrame, prefix: str) -> DataFrame:
        return get_latest_versions(leads_df, "uuid", "modified_at").select(
            "uuid",
            array(*TEXT_COLUMNS).alias(f"{prefix}_value"),
            col("modified_at").alias(f"{prefix}_at"),
        )

    staged_df, loaded_df = (
        LEAD_RULES.clean(df.select(*STAGING_COLUMNS)) for df in (staged_df, loaded_df)
    )
    loaded_df = prefilter_by_keys(loaded_df, staged_df, ["uuid"])
    joined_df = select_latest(loaded_df, "loaded").join(
        select_latest(staged_df, "staged"), "uuid"
    )
    fields = arrays_zip(
        lit(list(TEXT_COLUMNS)).alias("column_name"), "loaded_value", "staged_value"
    )
    is_stale = is_older(col("staged_at"), col("loaded_at")).alias("stale")
    comparison_df = joined_df.select("uuid", inline(fields), is_stale)
    return comparison_df.where(~col("loaded_value").eqNullSafe(col("staged_value")))


def find_duplicate_leads(leads_df: DataFrame) -> DataFrame:
    """Find uuids with multiple rows. ``distinct_rows`` is 1 if the rows are exact duplicates."""
    keyed_df = leads_df.where(has_text("uuid"))
    row_counts_df = keyed_df.groupBy(*leads_df.columns).agg(count("*").alias("_rows"))
    return (
        row_counts_df.groupBy("uuid")
        .agg(
            F.sum("_rows").alias("copies"),
            count("*").alias("distinct_rows"),
            F.sum(when(col("is_active"), col("_rows")).otherwise(0)).alias(
                "active_rows"
            ),
            F.min("modified_at").alias("first_modified"),
            F.max("modified_at").alias("last_modified"),
        )
        .where(col("copies") > 1)
    )
