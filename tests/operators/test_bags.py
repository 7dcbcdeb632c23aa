from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from stagelift.operators.bags import flag_rows_in, subtract_multiset
from tests.support.compare import (
    assert_same_rows,
    count_row_occurrences,
    largest_partition_share,
)
from tests.support.rows import frame

PAIR_COLUMNS = "a string, b string"
ROWS = st.lists(st.tuples(*[st.sampled_from([None, "x"])] * 2), max_size=40)


def test_flag_rows_in_matches_by_value_despite_hash_collisions(any_spark):
    lookup_rows = [("x", None), (None, None)]
    df = frame(any_spark, [*lookup_rows, (None, "x"), ("x", "")] * 4, PAIR_COLUMNS)
    actual = flag_rows_in(
        df, frame(any_spark, lookup_rows * 2, PAIR_COLUMNS), ["a", "b"], "held"
    )
    expected = [
        ("x", None, True),
        (None, None, True),
        (None, "x", False),
        ("x", "", False),
    ]
    assert_same_rows(actual, expected * 4)


@given(left=ROWS, right=ROWS)
def test_subtract_multiset_removes_at_most_one_occurrence_per_row(
    strained_spark, left, right
):
    left = left * 3
    actual = subtract_multiset(
        frame(strained_spark, left, PAIR_COLUMNS),
        frame(strained_spark, right, PAIR_COLUMNS),
    )
    assert count_row_occurrences(actual) == Counter(left) - Counter(right)


def test_subtract_multiset_spreads_duplicates_across_partitions(uncoalesced_spark):
    duplicates_df = uncoalesced_spark.range(3_000).selectExpr("id * 0 AS value")
    remaining_df = subtract_multiset(duplicates_df, duplicates_df.limit(1))
    assert remaining_df.count() == 2_999
    assert largest_partition_share(remaining_df) < 0.15
