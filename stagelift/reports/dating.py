"""Impact reports and diagnostics for the meeting date backfill."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from stagelift.functions.text import has_text, normalized, trimmed, without_nul
from stagelift.functions.times import is_too_far_ahead
from stagelift.leads import MEETING_DATE_RULE
from stagelift.operators.dates import get_latest_per_key, propose_dates, filter_not_null
from stagelift.operators.sequences import Sequences, preceding_max
from stagelift.operators.skew import lookup_join
from stagelift.operators.versions import is_older, with_validity_periods
from stagelift.sources.scratch import materialize

_PATH = "uploaded_gcs_path"

HORIZON_LIMITS_DAYS = (0, 7, 14, 21, 28, 42, 90, 365)

# Normalisers for matching URLs to paths, strictest first, keyed by the difference each ignores.
_NORMALIZERS = {"nul": without_nul, "spaces": trimmed, "case": normalized}


def preview_date_changes(
    leads_df: DataFrame, documents_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Dry-run the date backfill and return each lead's old date, new date and ``outcome``."""
    old_date = col("meeting_date")
    new_date = col("proposal.date")
    outcome = (
        when(~col("proposal.matched"), "unmatched")
        .when(col("proposal.reset"), "reset")
        .when(old_date.eqNullSafe(new_date), "unchanged")
        .when(new_date.isNull(), "erased")
        .when(old_date.isNull(), "filled")
        .otherwise("moved")
    )
    return propose_dates(leads_df, documents_df, MEETING_DATE_RULE, as_of).select(
        "uuid",
        "pdf_url",
        old_date.alias("old_date"),
        new_date.alias("new_date"),
        outcome.alias("outcome"),
    )


def find_masked_documents(
    documents_df: DataFrame, leads_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Find paths where a far-future date masks a valid one and would reset lead dates to today."""
    is_far_future = is_too_far_ahead(col("pdf_date"), as_of)
    path_stats_df = (
        filter_not_null(documents_df, _PATH)
        .groupBy(_PATH)
        .agg(
            F.max("pdf_date").alias("latest_date"),
            F.max(when(~is_far_future, col("pdf_date"))).alias("usable_date"),
            count_if(is_far_future).alias("future_rows"),
        )
    )
    masked_df = path_stats_df.where(isnotnull("usable_date") & (col("future_rows") > 0))
    lead_counts_df = _count_leads_per_url(leads_df).toDF(_PATH, "staged_leads")
    return masked_df.join(lead_counts_df, _PATH, "left").fillna({"staged_leads": 0})


def count_resets_by_limit(
    leads_df: DataFrame,
    documents_df: DataFrame,
    as_of: datetime,
    limits: Sequence[int] = HORIZON_LIMITS_DAYS,
) -> DataFrame:
    """For each horizon limit, count the leads whose document date would be reset to today."""
    latest_df = filter_not_null(
        get_latest_per_key(documents_df, [_PATH], "pdf_date"), "pdf_date"
    )
    matched_df = _count_leads_per_url(leads_df).join(
        latest_df, col("pdf_url") == col(_PATH)
    )

    def build_reset_counts(days: int) -> Column:
        is_reset = is_too_far_ahead(col("pdf_date"), as_of, days)
        return struct(
            lit(days).alias("days_ahead"),
            zeroifnull(F.sum("leads")).alias("dated_leads"),
            zeroifnull(F.sum(when(is_reset, col("leads")))).alias("reset_leads"),
            count_if(is_reset).alias("reset_documents"),
        )

    return matched_df.select(inline(array(*map(build_reset_counts, limits))))


def explain_unmatched(leads_df: DataFrame, documents_df: DataFrame) -> DataFrame:
    """Return each URL that matches no document path, with a ``reason`` and a suggested path."""
    paths_df = filter_not_null(documents_df, _PATH).select(_PATH).distinct()
    unmatched_df = _count_leads_per_url(leads_df).join(
        paths_df, col("pdf_url") == col(_PATH), "anti"
    )
    unmatched_df = materialize(unmatched_df, "unmatched-urls")
    # Prefilter the paths: few URLs are unmatched, and only paths that match one after full
    # normalisation can be candidates.
    unmatched_keys_df = unmatched_df.select(
        normalized("pdf_url").alias("loosest")
    ).distinct()
    join_key = normalized(_PATH).alias("loosest")
    candidates_df = paths_df.select(_PATH, join_key)
    path_lookup_df = (
        lookup_join(
            candidates_df,
            unmatched_keys_df,
            ["loosest"],
            "semi",
            keys_like=documents_df.select(join_key),
        )
        .select(_PATH, _explode_normalized_forms(_PATH))
        .groupBy("looseness", "form")
        .agg(F.min(_PATH).alias("path"))
    )
    url_forms_df = unmatched_df.select("*", _explode_normalized_forms("pdf_url"))
    path_match = when(isnotnull("path"), struct("looseness", "path"))
    best_matches_df = (
        lookup_join(url_forms_df, path_lookup_df, ["looseness", "form"])
        .groupBy("pdf_url", "leads")
        .agg(F.min(path_match).alias("best"))
    )
    has_url = has_text(trimmed("pdf_url"))
    mismatch_type = get(lit(list(_NORMALIZERS)), "best.looseness")
    reason = when(has_url, coalesce(mismatch_type, lit("no_document"))).otherwise(
        "no_url"
    )
    suggested_path = when(has_url, col("best.path")).alias("suggested_path")
    return best_matches_df.select(
        "pdf_url", "leads", reason.alias("reason"), suggested_path
    )


def find_unreferenced_documents(
    documents_df: DataFrame, leads_df: DataFrame
) -> DataFrame:
    """Find documents no lead references. U+0000 is ignored, as promotion strips it from URLs."""
    uploads_df = filter_not_null(documents_df, _PATH).withColumn(
        "url", without_nul(_PATH)
    )
    path_stats_df = uploads_df.groupBy(_PATH).agg(
        count("*").alias("uploads"),
        F.min("uploaded_at").alias("first_uploaded_at"),
        F.max("pdf_date").alias("pdf_date"),
    )
    referenced_urls_df = leads_df.select(without_nul("pdf_url").alias("url")).distinct()
    candidates_df = path_stats_df.withColumn("url", without_nul(_PATH))
    return lookup_join(
        candidates_df, referenced_urls_df, ["url"], "anti", keys_like=uploads_df
    ).drop("url")


def build_date_history(documents_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each path's latest date.

    A new version starts when the date is first set and each time it increases.
    """
    complete_df = documents_df.dropna(subset=[_PATH, "pdf_date", "uploaded_at"])
    upload_dates_df = complete_df.groupBy(
        _PATH, col("uploaded_at").alias("valid_from")
    ).agg(F.max("pdf_date").alias("pdf_date"))
    changes_df = (
        Sequences.of(upload_dates_df, [_PATH], ["valid_from"], keys_like=complete_df)
        .with_columns(date_before=preceding_max(col("pdf_date")))
        .where(is_older(col("date_before"), col("pdf_date")))
    )
    return with_validity_periods(changes_df).select(
        _PATH, "version", "pdf_date", "valid_from", "valid_to"
    )


def _count_leads_per_url(leads_df: DataFrame) -> DataFrame:
    return leads_df.groupBy("pdf_url").agg(count("*").alias("leads"))


def _explode_normalized_forms(column: str) -> Column:
    forms = array(*(normalizer(column) for normalizer in _NORMALIZERS.values()))
    return posexplode(forms).alias("looseness", "form")
