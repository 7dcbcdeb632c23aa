"""Tests for text functions. All inputs, including the corrupted ones, are synthetic."""

from decimal import Decimal

from stagelift.functions.amounts import parse_amount
from stagelift.functions.companies import core_name, split_names
from stagelift.functions.text import (
    has_nul,
    has_text,
    normalized,
    nul_count,
    without_nul,
)
from tests.support.rows import frame


def evaluate(spark, texts, *functions):
    df = frame(spark, [(text,) for text in texts], "text string")
    results = df.select("text", *(function("text") for function in functions)).collect()
    return {
        text: tuple(values) if len(values) > 1 else values[0]
        for text, *values in results
    }


def test_detects_and_removes_only_nul_characters(spark):
    expected = {
        "a\0b\0": (True, 2, "ab"),
        "\0": (True, 1, ""),
        "": (False, 0, ""),
        None: (None, None, None),
        "\\x00": (False, 0, "\\x00"),
        "é\0😀\x01": (True, 1, "é😀\x01"),
    }
    assert evaluate(spark, expected, has_nul, nul_count, without_nul) == expected


def test_normalized_trims_only_spaces_and_lowercases_only_ascii(spark):
    expected = {" \0 Ab C\0 ": "ab c", "\tÉİ\u00a0": "\tÉİ\u00a0", None: None}
    assert evaluate(spark, expected, normalized) == expected


def test_has_text_is_never_null(spark):
    expected = {None: False, "": False, " ": True}
    assert evaluate(spark, expected, has_text) == expected


def test_parse_amount_returns_exact_decimal_or_null(spark):
    expected = {
        "$1,250,000": Decimal("1250000"),
        " $45K\0": Decimal("45000"),
        "$1.25M": Decimal("1250000"),
        "0.01 Million": Decimal("10000"),
        "12.5": Decimal("12.50"),
        "999999999999.99m": Decimal("999999999999990000"),
        **dict.fromkeys(["1000000000000", "1.234", "$1K - $2K", "up to $5"]),
        **dict.fromkeys(["7\n", "５", "$", "", None]),
    }
    assert evaluate(spark, expected, parse_amount) == expected


def test_company_lists_are_split_into_distinct_names(spark):
    expected = {"A; B\0 ;;A ": ["A", "B"], " ; ": [], None: None}
    assert evaluate(spark, expected, split_names) == expected


def test_core_name_lowercases_and_strips_punctuation_and_legal_suffixes(spark):
    expected = {
        "The Acme Pipe and Valve Co., Inc.": "acme pipe & valve",
        "ACME PIPE&VALVE L.L.C.": "acme pipe & valve",
        "ØRN'S Paving & Co": "ørns paving",
        "Acme Company Co. Corp., Ltd., Inc.": "acme",
        "Inc Systems": "inc systems",
        "Sand Corporate": "sand corporate",
        "LLC": "llc",
        "???": "???",
    }
    assert evaluate(spark, expected, core_name) == expected
