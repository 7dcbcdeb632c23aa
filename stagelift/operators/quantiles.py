"""Exact quantiles for groups of any size."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from stagelift.operators.sequences import Sequences, running_sum
from stagelift.operators.skew import lookup_join


def exact_quantiles(
    df: DataFrame, key: str, value: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute one column per entry of ``percentiles`` for each non-null key, ignoring null values.

    Uses the nearest-rank method: percentile ``p`` of ``n`` values is the value at ascending rank
    ``ceil(p * n / 100)``. Spark's exact percentiles hold a whole group in one task's memory; this
    function distributes the ranking across tasks.
    """
    non_null = df.select(key, value).dropna()
    histogram = non_null.groupBy(key, value).agg(count("*").alias("_rows"))
    ranked = Sequences.of(histogram, [key], [value], keys_like=non_null).with_columns(
        _rank=running_sum(col("_rows"))
    )
    totals = non_null.groupBy(key).agg(count("*").alias("_total"))
    quantile_exprs = [
        F.min(when(col("_rank") * 100 >= col("_total") * percentile, col(value))).alias(
            name
        )
        for name, percentile in percentiles.items()
    ]
    with_totals = lookup_join(
        ranked.frame(), totals, [key], keys_like=non_null, likely_small=True
    )
    return with_totals.groupBy(key).agg(*quantile_exprs)
