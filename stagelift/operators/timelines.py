"""Parse free-text timelines, such as ``Q3 2025`` or ``18 months``, into date ranges.

Timelines have low cardinality, so each distinct value is parsed once, into a kind and two
row-independent bounds. A bound is an offset in ``months`` and ``days`` from an ``origin``: the
epoch, the row's anchor date, or the start of the anchor's year.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    array,
    ceil,
    coalesce,
    col,
    date_add,
    date_from_unix_date,
    element_at,
    expr,
    floor,
    lit,
    named_struct,
    regexp_extract,
    regexp_replace,
    transform,
    trim,
    trunc,
    unix_date,
    when,
)

from stagelift.functions.text import normalized
from stagelift.operators.skew import lookup_join

MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

# Maps each period name to its (first month, length in months).
PERIODS_OF_YEAR = {
    "": (1, 12),
    **{name: (number, 1) for number, name in enumerate(MONTHS, start=1)},
    **{name[:3]: (number, 1) for number, name in enumerate(MONTHS, start=1)},
    "q1": (1, 3),
    "q2": (4, 3),
    "q3": (7, 3),
    "q4": (10, 3),
    "h1": (1, 6),
    "h2": (7, 6),
    "spring": (3, 3),
    "summer": (6, 3),
    "autumn": (9, 3),
    "fall": (9, 3),
    "winter": (12, 3),
    "early": (1, 4),
    "mid": (5, 4),
    "late": (9, 4),
    "end": (12, 1),
}

# Values that source documents use for a missing timeline and for work with no end date.
NOT_STATED = ("", "n/a", "none", "not specified", "not stated", "tba", "tbd", "unknown")
ONGOING = ("continuing", "in progress", "ongoing", "under way", "underway")

NUMBER_WORDS = "one two three four five six seven eight nine ten eleven twelve".split()

_PERIOD_NAME = "|".join(filter(None, PERIODS_OF_YEAR))
_YEAR = r"(?:19|2\d)\d\d|this year|next year"
_RANGE_SEPARATOR = " (?:to|through|until|-) "

# Regex replacements that rewrite variants into the canonical form the patterns below expect.
_NORMALIZATION_RULES = {
    "[–—]": "-",
    r"(?<=\d),(?=\d{3}\b)": "",
    r"(?:[\s,]|\.(?!\d))++": " ",
    r"\bsept\b": "sep",
    r"\bfy ?(?:\d\d)?\d\d[-/](?:20)?(\d\d)\b": "fy20$1",
    r"\bfy ?(\d\d)\b": "fy20$1",
    r"\b(\d{4}) ([qh][1-4])\b": "$2 $1",
    **{
        rf"\b{word}\b": str(number) for number, word in enumerate(NUMBER_WORDS, start=1)
    },
    **{
        rf"\b(?:{name}|{name[:3]}) (\d\d?)(?:st|nd|rd|th)? (\d{{4}})\b": f"$2-{number}-$1"
        for number, name in enumerate(MONTHS, start=1)
    },
    rf"\b({_PERIOD_NAME})(?:{_RANGE_SEPARATOR}|-)({_PERIOD_NAME}) ({_YEAR})\z": "$1 $3 to $2 $3",
}

_DURATION = (
    r"\A(?:(?:within|in|over|for|about) )?(?:[\d.]++(?: ?- ?| to ))?(\d++(?:\.\d++)?)[ -]"
    r"(?:calendar )?(day|week|month|year)s?(?: (?:of|from|after) \D+)?\z"
)
_DEADLINE = r"\A(?:by|until|through|no later than) (?:the )?(.+)\z"
_OPEN_ENDED_RANGE = r"\A(?:from|starting|starts|beginning|begins)(?: in| on)? (.+)\z"
_RANGE = rf"\A(?:from )?(.+?)(?:{_RANGE_SEPARATOR}|(?<=\d{{4}})-(?=\d{{4}}))(.+)\z"
_PERIOD_OF_YEAR = rf"\A([a-z]*?|[qh][1-4])[ -]?(?:of )?({_YEAR})\z"
_ISO_DATE = r"\A[12]\d{3}-\d\d?-\d\d?\z"
_US_DATE = r"\A(\d\d?)/(\d\d?)/(\d{4})\z"

_EPOCH = "epoch"
_ANCHOR = "anchor"
_ANCHOR_YEAR = "anchor year"
_EPOCH_YEAR = 1970


def parse_timelines(
    rows: DataFrame, timeline: str, fiscal_year_starts: int = 7
) -> DataFrame:
    """Parse ``timeline`` into a ``timeline_reading`` struct for :func:`with_date_range` to resolve.

    ``FY2026`` ends in 2026 and starts in month ``fiscal_year_starts``. The timeline kinds are:

    * ``period``: ``Q3 2025``, ``FY2026``, ``late next year``, ``March 15, 2026``
    * ``range``: ``March 2025 to May 2026``, ``Q1-Q3 2026``
    * ``duration``: ``1.5 years``, ``within 6 weeks of award``, with the anchor as its first day
    * ``deadline``: ``by May 2026``, starting at the anchor unless that is past the deadline
    * ``open_ended``: ``ongoing``, ``starting in spring 2026``
    * ``not_stated`` and ``unrecognized``, without dates
    """
    parsed_df = _read(rows.select(timeline).distinct(), timeline, fiscal_year_starts)
    return lookup_join(rows, parsed_df, [timeline], likely_small=True)


def with_date_range(rows: DataFrame, anchor: Column) -> DataFrame:
    """Replace ``timeline_reading`` with ``timeline_kind``, ``start_date`` and ``end_date``.

    Relative timelines are resolved against the ``anchor`` date. Both dates are inclusive, the start
    is never after the end, and a date that cannot be derived from the text and anchor is null.
    """
    parsed = col("timeline_reading")
    start = col("start_date")
    end = col("end_date")
    return (
        rows.withColumns(
            {
                "timeline_kind": coalesce(parsed["kind"], lit("not_stated")),
                "start_date": _resolve_bound(parsed["start"], anchor),
                "end_date": _resolve_bound(parsed["end"], anchor),
            }
        )
        # If a relative end precedes the start, as it can in "March 2027 to late next year",
        # resolve it against the start date instead.
        .withColumn(
            "end_date",
            when(end < start, _resolve_bound(parsed["end"], start)).otherwise(end),
        )
        .withColumn("start_date", when(end < start, None).otherwise(start))
        .drop("timeline_reading")
    )


def _resolve_bound(bound: Column, anchor: Column) -> Column:
    origin = bound["origin"]
    origin_date = (
        when(origin == _ANCHOR, anchor)
        .when(origin == _ANCHOR_YEAR, trunc(anchor, "year"))
        .otherwise(date_from_unix_date(lit(0)))
    )
    resolved_date = date_add(add_months(origin_date, bound["months"]), bound["days"])
    return when(resolved_date <= date.max, resolved_date)


def _read(timelines_df: DataFrame, timeline: str, fiscal_year_starts: int) -> DataFrame:
    """Return each timeline with its parsed ``kind``, ``start`` bound and ``end`` bound."""
    normalized_text = normalized(timeline)
    for pattern, replacement in _NORMALIZATION_RULES.items():
        normalized_text = regexp_replace(normalized_text, pattern, replacement)
    text = col("_text")
    is_range, is_deadline, is_open_ended = (
        text.rlike(regex) for regex in (_RANGE, _DEADLINE, _OPEN_ENDED_RANGE)
    )
    single_period = regexp_replace(text, f"{_DEADLINE}|{_OPEN_ENDED_RANGE}", "$1$2")
    endpoints = when(
        is_range, array(*(regexp_extract(text, _RANGE, group) for group in (1, 2)))
    )
    periods = transform(
        endpoints.otherwise(array(single_period)),
        lambda x: _parse_period(x, fiscal_year_starts),
    )

    first = element_at("_periods", 1)
    last = element_at("_periods", -1)
    anchor_bound = _build_bound(_ANCHOR)
    parsed = (
        when(text.isin(*NOT_STATED), _build_parsed_timeline("not_stated"))
        .when(text.isin(*ONGOING), _build_parsed_timeline("open_ended", anchor_bound))
        .when(text.rlike(_DURATION), _parse_duration(text))
        .when(first.isNull() | last.isNull(), _build_parsed_timeline("unrecognized"))
        .when(
            is_deadline, _build_parsed_timeline("deadline", anchor_bound, last["end"])
        )
        .when(
            is_range & _is_reversed_range(first["start"], last["end"]),
            _build_parsed_timeline("unrecognized"),
        )
        .when(is_range, _build_parsed_timeline("range", first["start"], last["end"]))
        .when(is_open_ended, _build_parsed_timeline("open_ended", first["start"]))
        .otherwise(_build_parsed_timeline("period", first["start"], first["end"]))
    )
    periods_df = timelines_df.withColumn("_text", trim(normalized_text)).withColumn(
        "_periods", periods
    )
    return periods_df.select(timeline, parsed.alias("timeline_reading"))


def _parse_duration(text: Column) -> Column:
    """Parse a duration, rounding partial days up. Zero or out-of-range values are unrecognized."""
    amount = regexp_extract(text, _DURATION, 1).try_cast("decimal(18,6)")
    unit = regexp_extract(text, _DURATION, 2)
    months = amount * when(unit == "year", 12).when(unit == "month", 1).otherwise(0)
    days = amount * when(unit == "week", 7).when(unit == "day", 1).otherwise(0)
    end_day_offset = ceil(days + months % 1 * 30) - 1
    end = _build_bound(
        _ANCHOR, floor(months).try_cast("int"), end_day_offset.try_cast("int")
    )
    is_valid = (amount > 0) & (days + months * 28 <= date.max.toordinal())
    parsed = _build_parsed_timeline("duration", _build_bound(_ANCHOR), end)
    return when(is_valid, parsed).otherwise(_build_parsed_timeline("unrecognized"))


def _parse_period(text: Column, fiscal_year_starts: int) -> Column:
    """Parse a single date or a period of a year. Return null if ``text`` is neither."""
    fiscal_first_month = 1 if fiscal_year_starts == 1 else fiscal_year_starts - 12
    periods = {**PERIODS_OF_YEAR, "fy": (fiscal_first_month, 12)}
    map_entries = ", ".join(
        f"'{name}', array{month_span}" for name, month_span in periods.items()
    )
    period = expr(f"map({map_entries})")[regexp_extract(text, _PERIOD_OF_YEAR, 1)]
    year = regexp_extract(text, _PERIOD_OF_YEAR, 2)
    origin = when(year.endswith("year"), _ANCHOR_YEAR).otherwise(_EPOCH)
    year_offset = coalesce(
        year.try_cast("int") - _EPOCH_YEAR, (year == "next year").cast("int")
    )
    month_offset = year_offset * 12 + period[0] - 1
    parsed_period = _build_parsed_timeline(
        "period",
        _build_bound(origin, month_offset),
        _build_bound(origin, month_offset + period[1], -1),
    )

    iso_date = regexp_extract(regexp_replace(text, _US_DATE, "$3-$1-$2"), _ISO_DATE, 0)
    epoch_days = unix_date(iso_date.try_cast("date"))
    date_bound = _build_bound(_EPOCH, days=epoch_days)
    parsed_date = when(
        epoch_days.isNotNull(), _build_parsed_timeline("period", date_bound, date_bound)
    )
    return when((year != "") & period.isNotNull(), parsed_period).otherwise(parsed_date)


def _is_reversed_range(start: Column, end: Column) -> Column:
    """Return whether ``end`` precedes ``start``, or null if either bound depends on the anchor."""
    null_anchor = lit(None).cast("date")
    return _resolve_bound(end, null_anchor) < _resolve_bound(start, null_anchor)


def _build_bound(
    origin: Column | str, months: Column | int = 0, days: Column | int = 0
) -> Column:
    return _named_struct(origin=origin, months=months, days=days)


def _build_parsed_timeline(
    kind: str, start: Column | None = None, end: Column | None = None
) -> Column:
    return _named_struct(kind=kind, start=start, end=end)


def _named_struct(**fields: Column | str | int | None) -> Column:
    return named_struct(*(lit(item) for field in fields.items() for item in field))
