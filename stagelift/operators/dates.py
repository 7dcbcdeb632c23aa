"""Backfill a date column with the latest date per key from a source table."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType

from stagelift.errors import SchemaMismatchError
from stagelift.functions.times import (
    MAX_FUTURE_DAYS,
    is_too_far_ahead,
    reset_future_date,
)
from stagelift.operators.buckets import BucketedJoiner
from stagelift.operators.conform import require_columns
from stagelift.operators.prefilter import prefilter_by_keys
from stagelift.operators.sequences import Sequences, preceding_max, running_sum
from stagelift.operators.skew import lookup_join


@dataclass(frozen=True)
class DateRule:
    """Backfill rule: join ``key`` to ``source_key`` and set ``date`` to the max ``source_date``."""

    key: str
    date: str
    source_key: str
    source_date: str
    days_ahead: int = MAX_FUTURE_DAYS


def get_latest_per_key(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the max of ``column`` per key (including null keys), or null if it has no values."""
    return df.groupBy(*keys).agg(F.max(column).alias(column))


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is not null."""
    return df.where(isnotnull(column))


def propose_dates(
    df: DataFrame,
    source_df: DataFrame,
    rule: DateRule,
    as_of: datetime,
    into: str = "proposal",
    buckets: BucketedJoiner | None = None,
) -> DataFrame:
    """Add a struct column ``into`` that previews the result of :func:`backfill_dates` for each row.

    Its fields are ``matched`` (the key exists in the source), ``reset`` (the key's latest date is
    too far in the future) and ``date`` (the resulting date).
    """
    date_type = _get_common_date_type(df, source_df, rule)
    is_matched = isnotnull("_source")
    latest_date = col("_source.latest")
    corrected_date = reset_future_date(latest_date, as_of, rule.days_ahead, date_type)
    proposal = struct(
        is_matched.alias("matched"),
        is_too_far_ahead(latest_date, as_of, rule.days_ahead, date_type).alias("reset"),
        when(is_matched, corrected_date).otherwise(col(rule.date)).alias("date"),
    )
    joined_df = _join_source_aggregates(df, source_df, rule, buckets=buckets)
    return joined_df.withColumn(into, proposal).drop("_source")


def backfill_dates(
    df: DataFrame,
    source_df: DataFrame,
    rule: DateRule,
    as_of: datetime,
    buckets: BucketedJoiner | None = None,
) -> DataFrame:
    """Overwrite the date of every row whose key is in ``source_df``, leaving the rest unchanged.

    A matched row gets its key's latest source date, or null if all of those dates are null. If the
    latest date is too far in the future it is reset to today, even if the key has earlier dates.
    Keys must match exactly and null keys never match. The row count is preserved.

    Jobs that write full rows should pass ``buckets`` to avoid shuffling them.
    """
    proposed_df = propose_dates(
        df, source_df, rule, as_of, into="_proposal", buckets=buckets
    )
    return proposed_df.withColumn(rule.date, col("_proposal.date")).drop("_proposal")


def refresh_stale_dates(
    df: DataFrame,
    source_df: DataFrame,
    rule: DateRule,
    as_of: datetime,
    changed_at: str,
    recorded_at: str,
) -> DataFrame:
    """Backfill only rows whose key has a source record newer than the row's ``changed_at``."""
    date_type = _get_common_date_type(df, source_df, rule)
    joined_df = _join_source_aggregates(
        df, source_df, rule, F.max(recorded_at).alias("recorded_at")
    )
    corrected_date = reset_future_date(
        col("_source.latest"), as_of, rule.days_ahead, date_type
    )
    is_stale = col("_source.recorded_at") > col(changed_at)
    refreshed_date = when(is_stale, corrected_date).otherwise(col(rule.date))
    return joined_df.withColumn(rule.date, refreshed_date).drop("_source")


def replay_dates(
    df: DataFrame, source_df: DataFrame, rule: DateRule, clock: str, recorded_at: str
) -> DataFrame:
    """Compute a point-in-time backfill as of each row's ``clock``, ignoring later source records.

    Adds ``known_rows`` (the number of source rows recorded for the key by then) and
    ``replayed_date``. Both inputs are unioned into one timeline per key to avoid join fan-out.
    """
    _get_common_date_type(df, source_df, rule)
    source_events_df = source_df.dropna(subset=[rule.source_key, recorded_at]).select(
        col(rule.source_key).alias(rule.key),
        col(recorded_at).alias(clock),
        col(rule.source_date).alias("_recorded_date"),
        lit(False).alias("_is_row"),
    )
    timeline_df = df.withColumn("_is_row", lit(True)).unionByName(
        source_events_df, allowMissingColumns=True
    )
    running_aggs = Sequences.of(
        timeline_df, [rule.key], [clock, "_is_row"]
    ).with_columns(
        known_rows=running_sum((~col("_is_row")).cast("long")),
        _latest=preceding_max(col("_recorded_date")),
    )
    corrected_date = reset_future_date(col("_latest"), col(clock), rule.days_ahead)
    replayed_date = when(col("known_rows") > 0, corrected_date).otherwise(
        col(rule.date)
    )
    return (
        running_aggs.frame()
        .where("_is_row")
        .select(*df.columns, "known_rows", replayed_date.alias("replayed_date"))
    )


def count_matched(df: DataFrame, source_df: DataFrame, rule: DateRule) -> DataFrame:
    """Return one row counting matched rows with a non-null date, before and after a backfill."""
    key_counts_df = df.groupBy(rule.key).agg(
        count("*").alias("_rows"), count(rule.date).alias("_dated_rows")
    )
    source_keys_df = _group_source_by_key(df, source_df, rule).agg(
        bool_or(isnotnull(rule.source_date)).alias("_has_date")
    )
    count_after = when(col("_has_date"), col("_rows"))
    return key_counts_df.join(source_keys_df, rule.key).agg(
        zeroifnull(F.sum("_dated_rows")).alias("updated_count"),
        zeroifnull(F.sum(count_after)).alias("updated_count_after"),
    )


def _join_source_aggregates(
    df: DataFrame,
    source_df: DataFrame,
    rule: DateRule,
    *extra_aggs: Column,
    buckets: BucketedJoiner | None = None,
) -> DataFrame:
    """Add a ``_source`` struct of the ``latest`` date and ``extra_aggs``, or null if unmatched."""
    agg_struct = struct(F.max(rule.source_date).alias("latest"), *extra_aggs).alias(
        "_source"
    )
    aggregates_df = _group_source_by_key(df, source_df, rule).agg(agg_struct)
    return lookup_join(df, aggregates_df, [rule.key], buckets=buckets)


def _group_source_by_key(
    df: DataFrame, source_df: DataFrame, rule: DateRule
) -> GroupedData:
    """Prefilter the source by the keys of ``df`` and group by its key, aliased to ``rule.key``."""
    keys_df = df.select(col(rule.key).alias(rule.source_key))
    candidates_df = prefilter_by_keys(source_df, keys_df, [rule.source_key])
    return candidates_df.groupBy(col(rule.source_key).alias(rule.key))


def _get_common_date_type(
    df: DataFrame, source_df: DataFrame, rule: DateRule
) -> DataType:
    """Return the type shared by both date columns.

    Raises if the types differ, because a cast would depend on the session time zone.
    """
    require_columns(df.columns, [rule.key, rule.date], "The rows to date")
    require_columns(
        source_df.columns, [rule.source_key, rule.source_date], "The source rows"
    )
    target_type = df.schema[rule.date].dataType
    source_type = source_df.schema[rule.source_date].dataType
    if target_type != source_type:
        raise SchemaMismatchError(
            f"{rule.date} is {target_type.typeName()} but {rule.source_date} is {source_type.typeName()}"
        )
    return target_type
