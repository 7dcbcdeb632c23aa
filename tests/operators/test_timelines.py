"""Tests for timeline parsing. All timelines, including the corrupted ones, are synthetic."""

from datetime import date

from pyspark.sql.functions import col

from stagelift.operators.timelines import parse_timelines, with_date_range
from tests.support.rows import frame


def read(spark, timelines, anchor_date, **options):
    df = frame(
        spark, [(text, anchor_date) for text in timelines], "text string, anchor date"
    )
    ranges_df = with_date_range(parse_timelines(df, "text", **options), col("anchor"))
    return {
        text: " ".join(map(str, parsed)) for text, _, *parsed in ranges_df.collect()
    }


def test_resolves_timelines_relative_to_meeting_date(spark):
    expected = {
        "Q3 2025": "period 2025-07-01 2025-09-30",
        " fy\0 2026": "period 2025-07-01 2026-06-30",
        **dict.fromkeys(
            ["FY26", "FY 2025-26", "FY2025/2026"], "period 2025-07-01 2026-06-30"
        ),
        "2025 Q4": "period 2025-10-01 2025-12-31",
        "Sept. 2025.": "period 2025-09-01 2025-09-30",
        "February, 2028": "period 2028-02-01 2028-02-29",
        "Winter 2025": "period 2025-12-01 2026-02-28",
        "mid-2026": "period 2026-05-01 2026-08-31",
        "2026": "period 2026-01-01 2026-12-31",
        "late next year": "period 2026-09-01 2026-12-31",
        "this year": "period 2025-01-01 2025-12-31",
        "6/30/2025": "period 2025-06-30 2025-06-30",
        "1 month": "duration 2025-01-31 2025-02-27",
        "12-18 months": "duration 2025-01-31 2026-07-30",
        "Within 6 weeks of award": "duration 2025-01-31 2025-03-13",
        **dict.fromkeys(
            ["90 days", "90 calendar days"], "duration 2025-01-31 2025-04-30"
        ),
        **dict.fromkeys(["1095 days", "1,095 days"], "duration 2025-01-31 2028-01-30"),
        "1 day": "duration 2025-01-31 2025-01-31",
        "9000 years": "duration 2025-01-31 None",
        **dict.fromkeys(
            ["0 days", "99999 years", f"{'9' * 50} days"], "unrecognized None None"
        ),
        "March 15, 2026": "period 2026-03-15 2026-03-15",
        "By Sept. 1st, 2026": "deadline 2025-01-31 2026-09-01",
        "March to May 2026": "range 2026-03-01 2026-05-31",
        "Q1-Q3 2026": "range 2026-01-01 2026-09-30",
        "Six weeks": "duration 2025-01-31 2025-03-13",
        "1.5 years": "duration 2025-01-31 2026-07-30",
        "2 years": "duration 2025-01-31 2027-01-30",
        "By May 2026": "deadline 2025-01-31 2026-05-31",
        "by the end of 2025": "deadline 2025-01-31 2025-12-31",
        "By 2024-12-24": "deadline None 2024-12-24",
        "March 2025 to late next year": "range 2025-03-01 2026-12-31",
        "March 2027 to late next year": "range 2027-03-01 2028-12-31",
        "2025–2027": "range 2025-01-01 2027-12-31",
        "From Q2 2025 through Sep 2025": "range 2025-04-01 2025-09-30",
        "Ongoing": "open_ended 2025-01-31 None",
        "Starting in spring 2026": "open_ended 2026-03-01 None",
        **dict.fromkeys([None, "", "\0", "Not stated", "TBD"], "not_stated None None"),
        **dict.fromkeys(
            [
                "soon",
                "Q5 2025",
                "2/30/2025",
                "by then",
                "2027 to 2025",
                "2025 to whenever",
                "0000",
            ],
            "unrecognized None None",
        ),
    }
    assert read(spark, expected, date(2025, 1, 31)) == expected


def test_resolves_only_absolute_dates_without_meeting_date(spark):
    expected = {
        "Q1 2026": "period 2026-01-01 2026-03-31",
        "18 months": "duration None None",
        "By May 2026": "deadline None 2026-05-31",
        "May 2026 to late next year": "range 2026-05-01 None",
        "Ongoing": "open_ended None None",
    }
    assert read(spark, expected, None) == expected


def test_fiscal_year_start_month_is_configurable(spark):
    expected = {"FY2026": "period 2025-10-01 2026-09-30"}
    assert read(spark, expected, None, fiscal_year_starts=10) == expected
