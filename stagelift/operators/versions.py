"""Operators for versioned rows: ``key_col`` identifies an entity, ``time_col`` orders its versions.

Throughout this module, null timestamps sort first, and a null or empty key is treated as missing.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, lit, struct, when

from stagelift.functions.text import has_text
from stagelift.operators.conform import conform_to_schema
from stagelift.operators.prefilter import split_by_keys
from stagelift.operators.sequences import Sequences, next_row, previous_row, running_sum
from stagelift.operators.skew import lookup_join
from stagelift.sources.scratch import materialize


def is_older(timestamp: Column, other: Column) -> Column:
    """Return whether ``timestamp`` is strictly earlier than ``other``. The result is never null."""
    return other.isNotNull() & (timestamp.isNull() | (timestamp < other))


def get_latest_versions(df: DataFrame, key_col: str, time_col: str) -> DataFrame:
    """Return the latest row for each key, dropping rows without a key.

    Ties are broken by the greater value in the first column that differs, so the result does not
    depend on row order. The grouped max pre-aggregates a hot key to one row before the shuffle.
    """
    return _get_max_row_per_key(df.where(has_text(key_col)), key_col, time_col)


def deduplicate_versions(df: DataFrame, key_col: str, time_col: str) -> DataFrame:
    """Keep the latest row for each key, and drop exact duplicates among rows without a key."""
    keyless_row = when(~has_text(key_col), struct(*df.columns))
    return _get_max_row_per_key(df, key_col, time_col, keyless_row)


def upsert(
    target_df: DataFrame,
    changes_df: DataFrame,
    key_col: str,
    time_col: str,
    defaults: Mapping[str, Any],
) -> DataFrame:
    """Return ``target_df`` with the latest version of each key in ``changes_df`` merged in.

    That version updates the columns it provides in every older target row with the same key. New
    keys are inserted, with ``defaults`` or null in the missing columns. If the changed keys are
    small enough to broadcast, unaffected target rows are not shuffled.
    """
    candidates_df, unaffected_df = split_by_keys(target_df, changes_df, [key_col])
    latest_df = materialize(
        get_latest_versions(changes_df, key_col, time_col), "newest-changes"
    ).select(key_col, struct(*changes_df.columns).alias("_change"))
    is_stale = is_older(col(time_col), col("_change")[time_col])
    merged_row = when(is_stale, col("_change")).otherwise(struct(*changes_df.columns))
    target_only_cols = [
        name for name in target_df.columns if name not in changes_df.columns
    ]
    updated_df = lookup_join(
        candidates_df, latest_df, [key_col], keys_like=target_df
    ).withColumn("_winner", merged_row)
    existing_keys_df = candidates_df.select(key_col).distinct()
    unmatched_df = latest_df.join(existing_keys_df, key_col, "anti").select("_change.*")
    inserted_df = conform_to_schema(
        unmatched_df, target_df.schema, changes_df.columns, defaults
    )
    return inserted_df.unionByName(
        updated_df.select("_winner.*", *target_only_cols)
    ).unionByName(unaffected_df)


def deactivate_superseded(
    df: DataFrame, key_col: str, time_col: str, flag_col: str
) -> DataFrame:
    """Set ``flag_col`` to false on every row that has a strictly newer row with the same key."""
    revised_keys_df = (
        df.where(has_text(key_col))
        .groupBy(key_col)
        .agg(
            F.max(time_col).alias("_newest"),
            ((F.min(time_col) < F.max(time_col)) | bool_or(isnull(time_col))).alias(
                "_revised"
            ),
        )
        .where("_revised")
        .drop("_revised")
    )
    is_superseded = is_older(col(time_col), col("_newest"))
    return (
        lookup_join(df, revised_keys_df, [key_col], likely_small=True)
        .withColumn(flag_col, when(is_superseded, False).otherwise(col(flag_col)))
        .drop("_newest")
    )


def build_state_history(
    df: DataFrame, key_col: str, time_col: str, state_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history: one row per change in ``state_cols``, with its validity period.

    Rows without a key or timestamp are dropped. If a key has several states at the same timestamp,
    the greatest is used.
    """
    valid_df = df.where(has_text(key_col) & isnotnull(time_col))
    states_df = valid_df.groupBy(key_col, col(time_col).alias("valid_from")).agg(
        F.max(struct(*state_cols)).alias("_state")
    )
    changes = (
        Sequences.of(states_df, [key_col], ["valid_from"], keys_like=valid_df)
        .with_columns(_before=previous_row("_state"))
        .where(~col("_state").eqNullSafe(col("_before._state")))
    )
    return with_validity_periods(changes).select(
        key_col, "version", "_state.*", "valid_from", "valid_to"
    )


def with_validity_periods(changes: Sequences) -> DataFrame:
    """Add a sequential ``version``, and set ``valid_to`` to the next change's ``valid_from``."""
    numbered = changes.with_columns(
        version=running_sum(lit(1)), _next=next_row("valid_from")
    )
    return (
        numbered.frame().withColumn("valid_to", col("_next.valid_from")).drop("_next")
    )


def _get_max_row_per_key(
    df: DataFrame, key_col: str, time_col: str, *extra_keys: Column
) -> DataFrame:
    sort_key = struct(
        time_col, *(name for name in df.columns if name not in (key_col, time_col))
    )
    max_rows_df = df.groupBy(key_col, *extra_keys).agg(F.max(sort_key).alias("_row"))
    return max_rows_df.select(key_col, "_row.*").select(*df.columns)
