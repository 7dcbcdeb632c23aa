from pyspark.sql.functions import count_if

from stagelift.operators.bloom import (
    BITS_PER_KEY,
    build_bloom_filter,
    probe_bloom_filter,
)

NUM_MEMBERS = 50_000


def test_filter_at_capacity_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(2 * NUM_MEMBERS).selectExpr(
        "'key ' || id AS key", f"id < {NUM_MEMBERS} AS member"
    )
    bloom_filter = build_bloom_filter(
        keys_df.where("member"), "key", capacity=NUM_MEMBERS
    )
    probed_df = probe_bloom_filter(keys_df, "key", bloom_filter, "passes")
    positive_counts = dict(
        probed_df.groupBy("member").agg(count_if("passes")).collect()
    )
    assert positive_counts[True] == NUM_MEMBERS
    assert positive_counts[False] < NUM_MEMBERS / 400
    assert bloom_filter.count() <= NUM_MEMBERS * BITS_PER_KEY / 256 + 1


def test_empty_filter_rejects_all_keys(spark):
    keys_df = spark.range(3).selectExpr("string(id) AS key")
    probed_df = probe_bloom_filter(
        keys_df, "key", build_bloom_filter(keys_df.limit(0), "key", 0), "passes"
    )
    assert [row.passes for row in probed_df.collect()] == [False] * 3
