"""Join wide rows through a bucketed copy to avoid shuffling them.

A shuffle writes full rows with light compression, which for leads takes over three times the space
of the same rows in Parquet. Spark does not shuffle a table that is bucketed by the join key, so
only the narrow lookup table is shuffled.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from stagelift.session import get_shuffle_partitions
from stagelift.sources.scratch import discard, has_scratch_dir, materialize_buckets

# Session config: inputs that need more buckets than this fall back to a shuffle, since every task
# writes one file per bucket. Set to 0 to disable bucketing.
MAX_BUCKETS_CONF = "spark.stagelift.maxBuckets"
DEFAULT_MAX_BUCKETS = 256

# Each bucket is sorted by a single task, and this many leads take about 300 MB of task memory.
ROWS_PER_BUCKET = 400_000


class BucketedJoiner:
    """Manages temporary bucketed copies for joining about ``row_count`` rows.

    Join results remain readable until :meth:`close` is called.
    """

    def __init__(self, row_count: int = 0):
        self._needed = math.ceil(row_count / ROWS_PER_BUCKET)
        self._copies: list[DataFrame] = []

    def align(
        self, df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Co-partition both sides by ``join_keys`` if a bucketed copy can be written."""
        spark = df.sparkSession
        max_buckets = int(spark.conf.get(MAX_BUCKETS_CONF, str(DEFAULT_MAX_BUCKETS)))
        if not (0 < self._needed <= max_buckets and has_scratch_dir(spark)):
            return df, lookup_df
        parallelism = min(
            spark.sparkContext.defaultParallelism,
            get_shuffle_partitions(spark),
            max_buckets,
        )
        num_buckets = max(self._needed, parallelism)
        self._copies.append(materialize_buckets(df, join_keys, num_buckets))
        return self._copies[-1], lookup_df.repartition(num_buckets, *join_keys)

    def close(self) -> None:
        """Delete the bucketed copies."""
        while self._copies:
            discard(self._copies.pop())
