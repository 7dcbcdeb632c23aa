"""Multiset operations on DataFrame rows. Comparisons are null-safe and duplicates are preserved."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from stagelift.operators.prefilter import prefilter_by_keys, split_by_keys
from stagelift.operators.skew import hot_key_rows, lookup_join
from stagelift.session import get_shuffle_partitions


def flag_rows_in(
    df: DataFrame,
    other_df: DataFrame,
    columns: Sequence[str],
    flag_col: str,
    rows_like: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows that match a row of ``other_df`` on ``columns``.

    If ``df`` is expensive to compute, pass a cheaper DataFrame with the same values in ``columns``
    as ``rows_like``.
    """
    rows_like = df if rows_like is None else rows_like
    # Rows match on content. The leading hash only lets the sort skip most long string comparisons.
    join_keys = {"_content_hash": xxhash64(*columns), "_content": struct(*columns)}
    lookup_df = (
        prefilter_by_keys(other_df, rows_like, columns)
        .withColumns(join_keys)
        .select(*join_keys)
    )
    joined_df = lookup_join(
        df.withColumns(join_keys),
        lookup_df.distinct().withColumn(flag_col, lit(True)),
        list(join_keys),
        keys_like=rows_like.withColumns(join_keys),
    )
    return joined_df.withColumn(flag_col, isnotnull(flag_col)).drop(*join_keys)


def count_occurrences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count each distinct row of ``left`` on both sides as ``left_copies`` and ``right_copies``."""
    columns = left.columns
    combined_df = left.withColumn("_is_left", lit(True)).union(
        right.select(*columns, lit(False))
    )
    return (
        combined_df.groupBy(*columns)
        .agg(
            count_if("_is_left").alias("left_copies"),
            count_if(~col("_is_left")).alias("right_copies"),
        )
        .where(col("left_copies") > 0)
    )


def subtract_multiset(left: DataFrame, right: DataFrame) -> DataFrame:
    """Remove at most one matching row from ``left`` for each row of ``right``.

    Equivalent to ``exceptAll``, but avoids building all copies of a row in one task's memory.
    """
    remaining = col("left_copies") - col("right_copies")
    candidates_df, unmatched_df = split_by_keys(left, right, left.columns)
    counts_df = count_occurrences(candidates_df, right).select(
        *left.columns, remaining.alias("_copies")
    )
    return unmatched_df.union(repeat_rows(counts_df, "_copies"))


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, splitting large counts across tasks."""
    spark = df.sparkSession
    count = col(count_col)
    chunk_size = hot_key_rows(spark)
    chunks_df = (
        df.where(count > chunk_size)
        .withColumn("_start", explode(sequence(lit(0), count - 1, lit(chunk_size))))
        .repartition(get_shuffle_partitions(spark), "_start", *df.columns)
        .withColumn(count_col, least(count - col("_start"), lit(chunk_size)))
        .drop("_start")
    )
    bounded_df = df.where(count.between(1, chunk_size)).unionByName(chunks_df)
    return bounded_df.withColumn(count_col, explode(sequence(lit(1), count))).drop(
        count_col
    )
