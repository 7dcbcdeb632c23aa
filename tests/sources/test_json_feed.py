"""Tests for JSON feed decoding. All payloads, including malformed ones, are synthetic."""

import pytest
from pyspark.sql.types import StructType

from stagelift.errors import SchemaMismatchError
from stagelift.sources.json_feed import decode_messages
from tests.support.compare import assert_same_rows
from tests.support.rows import frame, utc

VALID_PAYLOADS = {
    "{}": (None, None),
    ' \r\n\t{"text": " a\\u0000\\n\\ud83d\\ude00 ", "at": null} \n': (
        " a\0\n😀 ",
        None,
    ),
    '{"text": "first", "text": "last"}': ("last", None),
    '{"text": "first", "text": null, "at": "bad", "at": null}': (None, None),
    '{"TEXT": "x", "other": {"text": "nested"}, "_seal": 1}': (None, None),
    '{"text": 12345678901234567890123}': ("12345678901234567890123", None),
    '{"text" : 12500000.50 }': ("12500000.50", None),
    '{"text": -1e400}': ("-1e400", None),
    '{"text": [12500000.50, 1e2, {"a": 1e400}]}': (
        '[12500000.50,1e2,{"a":1e400}]',
        None,
    ),
    '{"te\\u0078t": 0.12345678901234567890}': ("0.12345678901234567890", None),
    f'{{"other": {"9" * 1200}, "text": "#1#"}}': ("#1#", None),
    '{"text": true}': ("true", None),
    '{"text": [1,{"text":2.5}]}': ('[1,{"text":2.5}]', None),
    '{"text": "{\\"text\\": 1.50}"}': ('{"text": 1.50}', None),
    '{"at": "2024-02-29T23:59:59.5Z"}': (None, utc("2024-02-29 23:59:59.500")),
    '{"at": "2025-03-09T02:30:00Z"}': (None, utc("2025-03-09 02:30")),
    '{"at": "1500-01-01T00:00:00.000001Z"}': (None, utc("1500-01-01 00:00:00.000001")),
}

BAD_JSON = [
    None,
    "",
    " ",
    "null",
    "7",
    '""',
    '"text"',
    "[]",
    "[{}]",
    "{",
    '{"text": "cut',
    "{} x",
]
BAD_JSON += [
    "{}{}",
    "{},{}",
    "{}]",
    '{},{"_seal":"x"}]',
    "{'text': 1}",
    "{text: 1}",
    '{"a": 1,}',
]
BAD_JSON += [
    '{"a": NaN}',
    '{"text": 01.5}',
    '{"text": 1.}',
    '{"a": "\t"}',
    '{"a": "\\q"}',
    "{}\0",
]
BAD_JSON += ["\ufeff{}", "{} // note", '{"text": 1e}']

BAD_TIMES = [
    '""',
    '"next Tuesday"',
    "1736154454",
    "{}",
    '"2025-01-06"',
    '"2025-01-06T09:07:34"',
]
BAD_TIMES += [
    '"2025-02-29T00:00:00Z"',
    '"2025-01-06T24:00:00Z"',
    '"2025-01-06T09:07:60Z"',
]
BAD_TIMES += [
    '"2025-01-06T09:07:34.1234567Z"',
    '"2025-01-06T09:07:34.Z"',
    '"0000-01-01T00:00:00Z"',
]
BAD_TIMES += [
    '"2025-01-06T09:07:34+00:00"',
    '"2025-01-06T09:07:34Z\\n"',
    '" 2025-01-06T09:07:34Z"',
]


def test_every_payload_decodes_to_expected_outcome_without_raising(any_spark):
    expected = [
        (payload, "loaded", *values) for payload, values in VALID_PAYLOADS.items()
    ]
    expected += [(payload, "bad_json", None, None) for payload in BAD_JSON]
    expected += [
        (f'{{"text": "x", "at": {ts}}}', "bad_time", None, None) for ts in BAD_TIMES
    ]
    messages_df = frame(
        any_spark, [row[:1] for row in expected], "payload string"
    ).repartition(2)
    schema = StructType.fromDDL("text string, at timestamp")
    assert_same_rows(decode_messages(messages_df, schema), expected)


def test_unsupported_column_types_are_rejected(spark):
    with pytest.raises(SchemaMismatchError, match="size"):
        decode_messages(
            frame(spark, [], "payload string"), StructType.fromDDL("size int")
        )
