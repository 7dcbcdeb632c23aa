import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lag, lead, lit

from stagelift.operators.quantiles import exact_quantiles
from stagelift.operators.sequences import (
    Sequences,
    preceding_max,
    next_row,
    previous_row,
    running_sum,
)
from tests.support.compare import assert_same_rows, largest_partition_share
from tests.support.rows import frame


def test_sliced_windows_match_native_windows_when_filter_empties_slices(strained_spark):
    choice = random.Random(1).choice
    keys = [choice(["hot", None, f"cold {choice(range(60))}"]) for _ in range(400)]
    rows = [
        (key, i, choice([None, None, choice(range(i + 1))]))
        for i, key in enumerate(keys)
    ]
    rows = frame(strained_spark, rows, "key string, at int, value int")
    predicate = ~col("at").between(20, 330)
    sequences = Sequences.of(rows, ["key"], ["at"]).where(predicate)
    actual = sequences.with_columns(
        total=running_sum(col("at")),
        record=preceding_max(col("value")),
        before=previous_row("value"),
        after=next_row("value"),
    )
    lag_lead_columns = {name: col(name)["value"] for name in ("before", "after")}
    actual = actual.frame().withColumns(lag_lead_columns)

    window = Window.partitionBy("key").orderBy("at")
    expected = rows.where(predicate).select(
        "*",
        F.sum("at").over(window),
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        lag("value").over(window),
        lead("value").over(window),
    )
    assert_same_rows(actual, expected)


def test_numbers_tied_rows_of_single_key_across_partitions(uncoalesced_spark):
    df = uncoalesced_spark.range(20_000, numPartitions=32).selectExpr(
        "id * 0 key", "id * 0 at"
    )
    numbered_df = (
        Sequences.of(df, ["key"], ["at"]).with_columns(n=running_sum(lit(1))).frame()
    )
    assert tuple(numbered_df.agg(count_distinct("n"), F.max("n")).first()) == (
        20_000,
        20_000,
    )
    assert largest_partition_share(numbered_df) < 0.25


def test_exact_quantiles_use_nearest_rank_method(any_spark):
    values = [("wide", n) for n in range(1, 22)] + [("tied", n) for n in (5, 5, 5, 9)]
    df = frame(
        any_spark, [*values, ("tied", None), ("none", None)], "key string, value int"
    )
    actual = exact_quantiles(df, "key", "value", {"median": 50, "p95": 95, "top": 100})
    assert_same_rows(actual, [("wide", 11, 20, 21), ("tied", 5, 9, 9)])
