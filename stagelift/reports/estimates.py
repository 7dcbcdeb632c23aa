"""Approximate reports that use fixed-size sketches to avoid shuffling every key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    zeroifnull,
)

from stagelift.functions.text import has_text, null_if_empty, without_nul
from stagelift.functions.times import (
    MICROS_PER_SECOND,
    floor_div,
    micros_between,
    utc_month,
)
from stagelift.operators.bloom import build_bloom_filter, probe_bloom_filter
from stagelift.session import get_shuffle_partitions

PERCENTS = (5, 25, 50, 75, 95, 99)

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# A quantile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000
# Enough counters to keep the error in a value's count below 0.1% of the row count.
_MAX_COUNTERS = 3_000


def distinct_keys_by_month(leads_df: DataFrame) -> DataFrame:
    """Estimate distinct uuid and URL counts per creation month, plus an ``all`` total row."""
    key_columns = {"distinct_uuids": "uuid", "distinct_urls": "pdf_url"}
    month = coalesce(utc_month("created_at"), lit("unknown"))
    monthly_df = leads_df.groupBy(month.alias("month")).agg(
        count("*").alias("lead_rows"),
        *(
            hll_sketch_agg(null_if_empty(without_nul(column)), _REGISTER_BITS).alias(
                name
            )
            for name, column in key_columns.items()
        ),
    )
    total_df = monthly_df.select(
        lit("all"), zeroifnull(F.sum("lead_rows")), *map(hll_union_agg, key_columns)
    )
    return monthly_df.union(total_df).withColumns(
        {name: hll_sketch_estimate(name) for name in key_columns}
    )


def days_ahead_quantiles(
    documents_df: DataFrame, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate quantiles of the seconds from ``uploaded_at`` to ``pdf_date``, per upload month."""
    seconds_ahead = floor_div(
        micros_between("uploaded_at", "pdf_date"), MICROS_PER_SECOND
    )
    probabilities = [percent / 100 for percent in percents]
    monthly_df = (
        documents_df.dropna(subset=["pdf_date", "uploaded_at"])
        .groupBy(utc_month("uploaded_at").alias("month"))
        .agg(
            count("*").alias("documents"),
            percentile_approx(seconds_ahead, probabilities, _RANK_ACCURACY).alias(
                "seconds_ahead"
            ),
        )
    )
    quantiles = arrays_zip(lit(list(percents)).alias("percent"), "seconds_ahead")
    quantiles_df = monthly_df.select("month", "documents", inline(quantiles))
    return quantiles_df.select("month", "percent", "documents", "seconds_ahead")


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find all values that make up at least ``min_support`` of each column's non-null values.

    The result may include false positives, but none with a frequency below ``min_support / 2``.
    """
    threshold = min_support * 0.75
    # At most 1 / threshold values can reach the threshold. Add one, as the sketch also tracks null.
    k = int(1 / threshold) + 1
    num_counters = max(_MAX_COUNTERS, 20 * k)
    sketch_exprs = [
        f"struct('{name}' AS column_name, count(`{name}`) AS cells, "
        f"approx_top_k_accumulate(`{name}`, {num_counters}) AS sketch)"
        for name in columns
    ]
    # Merge the per-partition sketches in two stages so that no single task has to merge them all.
    merge_group = (
        spark_partition_id() % get_shuffle_partitions(df.sparkSession)
    ).alias("_merger")
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {k})"
    )
    return (
        df.select(*columns, merge_group)
        .groupBy("_merger")
        .agg(expr(f"array({', '.join(sketch_exprs)})").alias("sketches"))
        .select(inline("sketches"))
        .groupBy("column_name")
        .agg(F.sum("cells").alias("total_rows"), top_k.alias("top"))
        .select(
            "column_name", inline("top").alias("value", "estimated_rows"), "total_rows"
        )
        .where(
            isnotnull("value")
            & (col("estimated_rows") >= col("total_rows") * threshold)
        )
    )


def build_uuid_bloom_filter(leads_df: DataFrame) -> DataFrame:
    """Build a Bloom filter of cleaned uuids for :func:`probe_uuid_bloom_filter`.

    The filter uses two bytes per lead.
    """
    return build_bloom_filter(_clean_uuids(leads_df), "uuid", capacity=leads_df.count())


def probe_uuid_bloom_filter(
    staged_df: DataFrame, bloom_filter_df: DataFrame
) -> DataFrame:
    """Flag each staged uuid with ``maybe_loaded``, which is false only if it is definitely new."""
    uuid_counts_df = (
        _clean_uuids(staged_df).groupBy("uuid").agg(count("*").alias("staged_rows"))
    )
    return probe_bloom_filter(uuid_counts_df, "uuid", bloom_filter_df, "maybe_loaded")


def _clean_uuids(leads_df: DataFrame) -> DataFrame:
    return leads_df.select(without_nul("uuid").alias("uuid")).where(has_text("uuid"))
