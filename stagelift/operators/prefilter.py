"""Prefilter a large table by join key to avoid shuffling rows that cannot match.

Staging holds a single batch, while the documents and target tables hold the full history. When the
batch's keys are small enough to broadcast, non-matching rows are identified during the large table's
scan. Only key hashes are broadcast, so false positives are possible but false negatives are not.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from stagelift.operators.skew import is_broadcastable

# At eight bytes per hash, this limits the broadcast to tens of megabytes in memory.
MAX_BROADCAST_KEYS = 2_000_000


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys_df`` on the ``on`` columns, and all other rows.

    Matching is null-safe. Unless ``keys_df`` is broadcastable and ``df`` is not, all rows are
    returned in the first DataFrame.
    """
    if is_broadcastable(df) or df.select(*on).dtypes != keys_df.select(*on).dtypes:
        return df, df.limit(0)
    key_hashes = keys_df.select(xxhash64(*on).alias("_wanted")).distinct()
    # The size estimate is free and rules out most large inputs. The count confirms the actual size.
    if not is_broadcastable(key_hashes) or keys_df.count() > MAX_BROADCAST_KEYS:
        return df, df.limit(0)
    broadcast_hashes = broadcast(key_hashes)
    condition = xxhash64(*on) == col("_wanted")
    return df.join(broadcast_hashes, condition, "semi"), df.join(
        broadcast_hashes, condition, "anti"
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` that may match ``keys_df``. See :func:`split_by_keys`."""
    return split_by_keys(df, keys_df, on)[0]
