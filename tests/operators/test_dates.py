import pytest

from stagelift.errors import SchemaMismatchError
from stagelift.operators.dates import (
    DateRule,
    backfill_dates,
    count_matched,
    replay_dates,
)
from tests.support.compare import assert_same_rows
from tests.support.rows import CLOCK, HORIZON, MICROSECOND, TODAY, frame, utc

RULE = DateRule(key="url", date="day", source_key="path", source_date="found")
OLD = utc("1990-01-01")
MAY = utc("2024-05-01 09:30")
JUNE = utc("2024-06-01")

DOCUMENTS = [
    ("a", MAY),
    *[("b", source_date) for source_date in (MAY, JUNE, None, JUNE)],
    ("c", HORIZON),
    ("d", HORIZON + MICROSECOND),
    ("e", MAY),
    ("e", utc("2050-01-01")),
    ("f", None),
    (None, MAY),
    ("h", MAY),
]

# (case name, lead URL, original date, expected date). The corrupted URL is synthetic.
CASES = [
    ("fills a gap", "a", None, MAY),
    *[("the latest date wins, for every copy", "b", OLD, JUNE)] * 5,
    ("on the horizon", "c", OLD, HORIZON),
    ("just past the horizon", "d", OLD, TODAY),
    ("a bad date hides a good one", "e", OLD, TODAY),
    ("a match without dates erases", "f", OLD, None),
    ("unmatched, however far ahead", "g", utc("2050-01-01"), utc("2050-01-01")),
    ("null never matches", None, OLD, OLD),
    ("case matters", "H", OLD, OLD),
    ("a NUL matters", "h\0", OLD, OLD),
]


def tables(spark):
    leads_df = frame(
        spark, [case[:3] for case in CASES], "name string, url string, day timestamp"
    )
    return leads_df, frame(spark, DOCUMENTS, "path string, found timestamp")


def test_backfill(any_spark):
    actual = backfill_dates(*tables(any_spark), RULE, CLOCK)
    assert_same_rows(
        actual, [(name, url, expected_date) for name, url, _, expected_date in CASES]
    )


def test_backfill_is_idempotent(spark):
    leads_df, documents_df = tables(spark)
    backfilled_df = backfill_dates(leads_df, documents_df, RULE, CLOCK)
    assert_same_rows(
        backfill_dates(backfilled_df, documents_df, RULE, CLOCK), backfilled_df
    )


def test_backfill_preserves_extra_columns_in_order(any_spark):
    leads_df, documents_df = tables(any_spark)
    leads_df = leads_df.selectExpr("1 AS `odd.name`", "*", "'x' AS path", "2 AS found")
    assert backfill_dates(leads_df, documents_df, RULE, CLOCK).dtypes == leads_df.dtypes


def test_backfill_supports_self_join(any_spark):
    df = frame(any_spark, [("a", MAY), ("a", JUNE)] * 3, "url string, day timestamp")
    actual = backfill_dates(df, df, DateRule("url", "day", "url", "day"), CLOCK)
    assert_same_rows(actual, [("a", JUNE)] * 6)


def test_backfill_rejects_missing_columns_and_mismatched_date_types(spark):
    leads_df, documents_df = tables(spark)
    with pytest.raises(SchemaMismatchError, match="url"):
        backfill_dates(leads_df.drop("url"), documents_df, RULE, CLOCK)
    with pytest.raises(SchemaMismatchError, match="found is date"):
        backfill_dates(
            leads_df,
            documents_df.selectExpr("path", "date(found) AS found"),
            RULE,
            CLOCK,
        )


def test_count_matched_counts_dated_rows_not_changed_rows(spark):
    assert_same_rows(count_matched(*tables(spark), RULE), [(9, 9)])


def test_replay_uses_source_records_as_of_each_row_timestamp(any_spark):
    source_df = frame(
        any_spark,
        [("a", MAY, MAY), ("a", utc("2050-01-01"), JUNE), ("a", JUNE, None)],
        "path string, found timestamp, recorded timestamp",
    )
    later_time = utc("2024-07-04 18:00")
    expected = [(MAY - MICROSECOND, 0, OLD), (MAY, 1, MAY), (None, 0, OLD)]
    expected += [(later_time, 2, utc("2024-07-04"))] * 12
    leads = [("a", OLD, as_of) for as_of, _, _ in expected]
    leads = frame(any_spark, leads, "url string, day timestamp, clock timestamp")
    actual = replay_dates(leads, source_df, RULE, "clock", "recorded").drop(
        "url", "day"
    )
    assert_same_rows(actual, expected)
