import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from stagelift.operators.skew import HOT_KEY_ROWS, find_hot_keys, lookup_join
from tests.support.compare import (
    assert_same_rows,
    largest_partition_share,
    get_physical_plan,
)
from tests.support.rows import frame


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(strained_spark, how):
    keys = [1] * 20 + [None] * 20 + [7] * 20 + [2, 3]
    df = frame(strained_spark, enumerate(keys), "n int, key int")
    tags = [(1, "hot"), (2, "cold"), (None, "null")]
    lookup_df = frame(strained_spark, tags, "key long, tag string")
    actual = lookup_join(df, lookup_df, ["key"], how)
    assert actual.columns[:2] == ["n", "key"]
    assert_same_rows(actual, df.join(lookup_df, "key", how).select(actual.columns))


@pytest.mark.parametrize("hot_key", [0, None])
def test_spreads_duplicate_hot_key_rows_across_partitions(uncoalesced_spark, hot_key):
    key = when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id"))
    df = uncoalesced_spark.range(20_000, numPartitions=32).select(key.alias("key"))
    lookup_df = uncoalesced_spark.range(20_000).selectExpr("id AS key", "-id AS tag")
    assert largest_partition_share(df.join(lookup_df, "key", "left")) > 0.5
    assert largest_partition_share(lookup_join(df, lookup_df, ["key"])) < 0.15


def test_sampling_detects_only_hot_keys(spark):
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS, "10000")
    keys_df = session.range(300_000).selectExpr("if(id % 3 = 0, -1, id % 500) AS key")
    (hot_key_hash,) = session.sql("SELECT xxhash64(-1L)").first()
    assert find_hot_keys(keys_df) == {hot_key_hash: pytest.approx(100_000, rel=0.2)}


def test_partition_assignment_is_deterministic_on_recomputation(uncoalesced_spark):
    df = uncoalesced_spark.range(2_000, numPartitions=8).selectExpr(
        "id", "id % 2 AS key"
    )
    joined_df = lookup_join(
        df, uncoalesced_spark.range(2).toDF("key"), ["key"], "inner"
    )
    first_df, second_df = (
        joined_df.select("id", spark_partition_id()) for _ in range(2)
    )
    assert_same_rows(first_df, second_df)


def test_join_with_small_aggregate_avoids_shuffling_large_table(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    df = session.range(200_000).selectExpr("id % 3 AS key")
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"], likely_small=True)
    assert "hashpartitioning" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df.distinct(), [(0, 66_667), (1, 66_667), (2, 66_666)])
