"""Skew-tolerant joins for data where one key holds a large share of the rows.

Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle.
Lookups here are usually aggregated by key just before the join, so they do not qualify. Hot keys are
therefore detected by sampling and salted explicitly. Sampling affects partitioning, never results.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from stagelift.operators.buckets import BucketedJoiner
from stagelift.session import get_shuffle_partitions
from stagelift.sources.scratch import materialize

# Session config: a key with more rows than this is distributed across multiple tasks.
HOT_KEY_ROWS = "spark.stagelift.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Keys beyond this limit each hold under 1/10,000 of the rows and get no skew handling.
MAX_HOT_KEYS = 10_000

_SAMPLED_ROWS_PER_HOT_KEY = 100


def hot_key_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(HOT_KEY_ROWS, str(DEFAULT_HOT_KEY_ROWS)))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def find_hot_keys(keys_df: DataFrame) -> dict[int, float]:
    """Map each hot key's ``xxhash64`` to its estimated row count. Pass only the key columns."""
    threshold = hot_key_rows(keys_df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    hot_key_counts = (
        keys_df.sample(fraction=fraction, seed=0)
        .groupBy(xxhash64(*keys_df.columns))
        .count()
        .where(col("count") > threshold * fraction)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return {
        key_hash: sample_count / fraction for key_hash, sample_count in hot_key_counts
    }


def isin_hashes(expression: str, hashes: Iterable[int]) -> Column:
    """Build a SQL ``IN`` predicate, since ``isin`` is slow to pass thousands of literals to the JVM."""
    return expr(f"{expression} IN ({', '.join(f'{key_hash}L' for key_hash in hashes)})")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    keys_like: DataFrame | None = None,
    likely_small: bool = False,
    buckets: BucketedJoiner | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with one row per key. Null keys never match.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. The columns of ``df`` come first, in their
    original order. No join hints are applied, so Spark decides whether to broadcast either side.

    If ``df`` is expensive to compute, pass a cheaper DataFrame with the same hot keys as
    ``keys_like``. Spark cannot predict that an aggregate of a large table is small, so
    ``likely_small`` materializes the lookup first and its actual size determines whether ``df`` is
    shuffled. If ``buckets`` is given, wide rows use a bucketed join instead of a shuffle.
    """
    sample_source = df if keys_like is None else keys_like
    needs_shuffle = not (is_broadcastable(lookup) or is_broadcastable(sample_source))
    if needs_shuffle and likely_small:
        lookup = materialize(lookup, "lookup")
        needs_shuffle = not is_broadcastable(lookup)
    if needs_shuffle:
        # Hashes depend on the data type, so cast both sides to the common type a union would use.
        key_schema = df.select(*on).union(lookup.select(*on)).schema
        join_keys = [col(field.name).cast(field.dataType) for field in key_schema]
        if hot_keys := find_hot_keys(sample_source.select(*join_keys)):
            df, lookup = _salt_join_keys(df, lookup, xxhash64(*join_keys), hot_keys)
            # Sorting by the salted hash is faster, but rows sorted by key compress better.
            on = [*on, "_slot"] if buckets else ["_slot", *on]
        if buckets:
            df, lookup = buckets.align(df, lookup, on)

    key_aliases = {key: f"_lookup_key_{position}" for position, key in enumerate(on)}
    join_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    joined = df.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how)
    return joined.drop("_slot", *key_aliases.values())


def _salt_join_keys(
    df: DataFrame, lookup: DataFrame, key_hash: Column, hot_keys: dict[int, float]
) -> tuple[DataFrame, DataFrame]:
    """Add a salted key hash, ``_slot``, to both sides, replicating lookup rows once per salt.

    A row's salt is derived from its source partition ID. Unlike a random salt, it is stable across
    task retries. Unlike a row hash, it also spreads out exact duplicates.
    """
    num_salts = _salts_per_key(df.sparkSession, hot_keys)
    slot = col("_slot")
    salted = df.withColumn("_slot", key_hash).withColumn(
        "_slot", slot.bitwiseXOR(spark_partition_id() % num_salts)
    )
    replicated = (
        lookup.withColumn("_slot", key_hash)
        .withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
        .withColumn("_slot", slot.bitwiseXOR(col("_salt")))
        .drop("_salt")
    )
    return salted, replicated


def _salts_per_key(spark: SparkSession, hot_keys: dict[int, float]) -> Column:
    """Return the salt count for the hash in ``_slot``: a power of four that grows with row count."""
    threshold = hot_key_rows(spark)
    num_partitions = get_shuffle_partitions(spark)
    salt_tiers = defaultdict(list)
    for key_hash, row_count in hot_keys.items():
        salt_tiers[
            min(4 ** math.ceil(math.log(row_count / threshold, 4)), num_partitions)
        ].append(key_hash)
    cases = [
        when(isin_hashes("_slot", hashes), num_salts)
        for num_salts, hashes in salt_tiers.items()
    ]
    return coalesce(*cases, lit(1))
