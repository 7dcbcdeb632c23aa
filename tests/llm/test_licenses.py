import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stagelift.llm.license_templates import TEMPLATES
from stagelift.llm.licenses import (
    GRAM,
    WINDOW,
    TemplateIndex,
    align,
    winnow,
    with_licenses,
)
from stagelift.llm.words import TokenizedBatch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    apply_word_edits,
    generate_prose,
)

TEXTS = [(name, re.sub(r"\{\{|\}\}", "", text).strip()) for name, text in TEMPLATES]
MIT = max((text for name, text in TEXTS if name == "MIT"), key=len)


@pytest.fixture(scope="module")
def scan():
    index = TemplateIndex(TEMPLATES, 0.8, 48)
    return lambda *texts: index.scan(pa.array(texts))["licenses"].to_pylist()


def test_each_template_matches_only_its_own_license_at_correct_offsets(scan):
    matches = scan(
        *(f"Été 😀\n{text}\n{generate_prose(n)}" for n, (_, text) in enumerate(TEXTS))
    )
    assert matches == [
        [
            {
                "license": name,
                "start": 6,
                "end": 6 + len(text.rstrip("./")),
                "coverage": 1.0,
            }
        ]
        for name, text in TEXTS
    ]


def test_reworded_and_reflowed_license_has_partial_coverage(scan):
    # Deliberately corrupted for the test.
    reworded = (
        apply_word_edits(MIT, 14, 0)
        .replace("Software,", "Software, my work,")
        .replace(" ", "\n# ")
    )
    [[match]], [fragment_matches] = scan(reworded.lower()), scan(MIT[:200])
    assert match["license"] == "MIT" and 0.85 < match["coverage"] < 0.95
    assert fragment_matches == []


@pytest.mark.parametrize(
    "text",
    [
        "Released under the XYZ License.",
        "Licensed under CC BY-XX 4.0",
        "All human rights reserved",
    ],
)
def test_match_requires_key_phrases(scan, text):
    assert scan(text) == [[]]


@pytest.mark.parametrize(
    "name, ending",
    [("ISC", "PERFORMANCE OF THIS SOFTWARE"), ("Unlicense", "unlicense.org")],
)
def test_match_extends_to_end_of_short_license(scan, name, ending):
    text = " ".join(
        max(
            (text for license_name, text in TEXTS if license_name == name), key=len
        ).split()
    )
    [[match]] = scan(text)
    assert match["license"] == name and text[: match["end"]].endswith(ending)


@pytest.mark.parametrize("name", ["BSD-2-Clause", "BSD-3-Clause"])
def test_detects_bsd_conditions_without_disclaimer(scan, name):
    full_text = max(
        (text for license_name, text in TEXTS if license_name == name), key=len
    )
    [[match]] = scan(full_text.partition("THIS SOFTWARE")[0])
    assert (match["license"], match["coverage"]) == (name, 1.0)


@pytest.mark.parametrize(
    "name", ["Apache-2.0", "BSD-3-Clause", "ISC", "MIT", "Unlicense"]
)
def test_reports_every_forty_word_excerpt_with_coverage(name):
    template = max(
        (text for license_name, text in TEMPLATES if license_name == name), key=len
    )
    words = re.findall(r"\w+", template)
    excerpts = [" ".join(words[n : n + 40]) for n in range(len(words) - 39)]
    matches = TemplateIndex([(name, template)], 0.8, 48).scan(pa.array(excerpts))[
        "licenses"
    ]
    assert matches.to_pylist() == [
        [{"license": name, "start": 0, "end": len(text), "coverage": 40 / len(words)}]
        for text in excerpts
    ]


def test_matches_do_not_cross_document_boundaries(scan):
    assert scan("Released under the", "MIT License") == [[], []]


def test_reports_all_matches_in_long_text(spark):
    long_text = f"{'All rights reserved. ' * 300}{generate_prose(0, 150_000)} {MIT}"
    *edge_case_matches, matches = collect_by_doc_id(
        with_licenses(documents(spark, [*EDGE_CASE_TEXTS, long_text])), "licenses"
    )
    assert not any(edge_case_matches)
    assert [match["license"] for match in matches] == ["All-Rights-Reserved"] * 300 + [
        "MIT"
    ]


@settings(max_examples=200)
@given(st.text("ab", min_size=GRAM + WINDOW - 1), st.text("abc"), st.text("abc"))
def test_texts_with_long_common_substring_share_a_fingerprint(common, prefix, suffix):
    left, right = (
        winnow(TokenizedBatch(pa.array([text])))[0]
        for text in (prefix + common, common + suffix)
    )
    assert set(left) & set(right)


@settings(max_examples=200)
@given(st.text("abc", min_size=1, max_size=8), st.text("abc", max_size=8))
def test_wide_band_alignment_matches_full_smith_waterman(template, text):
    score_matrix = [[0] * (len(text) + 1) for _ in range(len(template) + 1)]
    for i, template_char in enumerate(template):
        for j, text_char in enumerate(text):
            diagonal_score = score_matrix[i][j] + (
                2 if template_char == text_char else -1
            )
            score_matrix[i + 1][j + 1] = max(
                0,
                diagonal_score,
                score_matrix[i][j + 1] - 1,
                score_matrix[i + 1][j] - 1,
            )
    score, matched_positions = align(list(template), list(text), 0, 8)
    assert score == max(map(max, score_matrix)) <= 2 * len(matched_positions)
    assert all(template[i] == text[j] for i, j in matched_positions.items())
