"""Tests for NUL character detection and removal. The corrupted strings are synthetic."""

from hypothesis import given
from hypothesis import strategies as st

from stagelift.leads import STAGING_SCHEMA, TEXT_COLUMNS
from stagelift.operators.conform import text_columns
from stagelift.operators.nul import count_rows_and_nuls, nul_profile, strip_nul
from tests.support.compare import assert_same_rows
from tests.support.rows import frame, staged

CELLS = st.none() | st.text(st.just("\0") | st.characters(codec="utf-8"), max_size=6)


def test_lead_rules_cover_all_staging_text_columns():
    assert sorted(TEXT_COLUMNS) == sorted(text_columns(STAGING_SCHEMA))


def test_profile_nuls_counts_cells_not_characters_or_rows(spark):
    rows = [staged(**dict.fromkeys(TEXT_COLUMNS, "a\0\0")), staged(uuid="\0"), staged()]
    profile = nul_profile(frame(spark, rows, STAGING_SCHEMA), TEXT_COLUMNS).first()
    assert (profile.status_bad, profile.uuid_bad) == (1, 2)
    assert (profile.dirty_cells, profile.dirty_rows) == (18, 2)


def test_strip_nul_preserves_unlisted_columns(spark):
    df = frame(spark, [("a\0", "b\0")], "listed string, other string")
    assert_same_rows(strip_nul(df, ["listed"]), [("a", "b\0")])


@given(st.lists(st.tuples(CELLS, CELLS), min_size=20, max_size=60))
def test_nul_counts_and_removal_match_python_reference(spark, rows):
    df = frame(spark, rows, "a string, b string")
    nul_counts = {
        name: sum("\0" in (row[i] or "") for row in rows) for i, name in enumerate("ab")
    }
    assert count_rows_and_nuls(df, ["a", "b"]) == (len(rows), nul_counts)
    expected = [tuple(cell and cell.replace("\0", "") for cell in row) for row in rows]
    assert_same_rows(strip_nul(df), expected)
