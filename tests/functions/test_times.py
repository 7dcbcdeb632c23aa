from datetime import date, datetime, timedelta, timezone

from pyspark.sql.functions import col, lit

from stagelift.functions.times import (
    add_fixed_days,
    reset_future_date,
    resolve_as_of,
    utc_date,
    utc_day_start,
    utc_month,
)
from tests.support.awkward import TIMES
from tests.support.compare import assert_same_rows
from tests.support.rows import CLOCK, HORIZON, MICROSECOND, TODAY, frame


def test_resolve_as_of_always_returns_utc():
    tokyo_time = CLOCK.astimezone(timezone(timedelta(hours=9)))
    assert resolve_as_of(tokyo_time).isoformat() == "2025-03-03T12:00:00+00:00"
    assert resolve_as_of(CLOCK.replace(tzinfo=None)) == CLOCK
    assert abs(resolve_as_of() - datetime.now(timezone.utc)) < timedelta(minutes=1)


def test_date_functions_ignore_session_time_zone(any_spark):
    df = frame(any_spark, [(ts,) for ts in TIMES], "at timestamp")
    date_columns = [function("at") for function in (utc_day_start, utc_date, utc_month)]
    actual = df.select(add_fixed_days("at", 28), *date_columns)
    midnight = {"hour": 0, "minute": 0, "second": 0, "microsecond": 0}
    expected = [
        (ts + timedelta(days=28), ts.replace(**midnight), ts.date(), f"{ts:%Y-%m}")
        for ts in filter(None, TIMES)
    ]
    assert_same_rows(actual, [*expected, (None,) * 4])


def test_date_beyond_horizon_is_reset_to_today_not_clamped(any_spark):
    past_ts = CLOCK - timedelta(days=20_000)
    df = frame(
        any_spark,
        [(HORIZON,), (HORIZON + MICROSECOND,), (past_ts,), (None,)],
        "at timestamp",
    )
    actual = df.select(
        reset_future_date(col("at"), CLOCK), reset_future_date(col("at"), lit(CLOCK))
    )
    assert_same_rows(actual, [(ts, ts) for ts in (HORIZON, TODAY, past_ts, None)])


def test_reset_future_date_supports_date_type_and_custom_horizon(any_spark):
    df = frame(any_spark, [(date(2025, 3, 5),), (date(2025, 3, 6),)], "day date")
    actual = df.select(reset_future_date(col("day"), CLOCK, days=2, data_type="date"))
    assert_same_rows(actual, [(date(2025, 3, 5),), (date(2025, 3, 3),)])
