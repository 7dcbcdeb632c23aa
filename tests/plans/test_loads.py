import pytest

from stagelift.errors import CountMismatchError, SchemaMismatchError
from stagelift.leads import STAGING_SCHEMA
from stagelift.operators.counts import Reconciliation
from stagelift.plans.document_dates import merge_uploads, open_document_dates
from stagelift.plans.loads import (
    AppendMissingReport,
    append_missing,
    append_staged,
    drain_if_matched,
    undo_append,
    upsert_staged,
)
from stagelift.plans.maintenance import compact_leads
from stagelift.plans.promotion import promote
from tests.plans.examples import EXISTING_TARGET_ROWS, OLD, PROMOTED, STAGED
from tests.support.compare import assert_same_rows, count_row_occurrences
from tests.support.rows import CLOCK, frame, make_target_row


def test_append_preserves_staging_and_undo_removes_one_copy_per_row(staging, target):
    unrepaired = [make_target_row(**lead) for lead in STAGED]
    assert append_staged(staging, target) == Reconciliation(4, 1, 5)
    assert append_staged(staging, target).verdict == "matched"
    assert undo_append(staging, target) == 4
    assert_same_rows(target.read(), EXISTING_TARGET_ROWS + unrepaired)
    assert_same_rows(staging.read(), STAGED)


def test_append_fails_before_writing_if_staging_column_is_missing(make_table, target):
    with pytest.raises(SchemaMismatchError, match="uuid"):
        append_staged(make_table(STAGED, STAGING_SCHEMA[:-1]), target)
    assert (target.version().number, target.unused_folders()) == (0, [])


def test_staging_is_drained_only_when_counts_match(staging):
    snapshot = staging.snapshot()
    assert not drain_if_matched(staging, snapshot, Reconciliation(4, 1, 4))
    assert not drain_if_matched(staging, snapshot, Reconciliation(4, None, 5))
    assert staging.count() == 4
    assert drain_if_matched(staging, snapshot, Reconciliation(4, 1, 5))
    assert staging.count() == 0


def test_append_missing_ignores_dates_and_is_idempotent(
    spark, staging, documents, target
):
    lead_with_old_date = {**PROMOTED[-1], "meeting_date": OLD}
    target.append(frame(spark, [lead_with_old_date], target.schema))
    first, second = (
        append_missing(staging, documents, target, CLOCK) for _ in range(2)
    )
    assert first == AppendMissingReport(staged=4, appended=3, skipped=1)
    assert second == AppendMissingReport(staged=4, appended=0, skipped=4)
    assert_same_rows(
        target.read(), [*EXISTING_TARGET_ROWS, *PROMOTED[:-1], lead_with_old_date]
    )


def test_append_missing_raises_on_count_mismatch(
    staging, documents, target, monkeypatch
):
    original_append = target.append
    monkeypatch.setattr(
        target, "append", lambda df: original_append(df.where("uuid = '1'"))
    )
    with pytest.raises(CountMismatchError):
        append_missing(staging, documents, target, CLOCK)


def test_upsert_quarantines_leads_without_uuid_and_is_idempotent(
    make_table, staging, target
):
    quarantine = make_table([], STAGING_SCHEMA)
    upsert_staged(staging, target, quarantine)
    merged_counts = count_row_occurrences(target.read())
    upsert_staged(staging, target, quarantine)
    assert count_row_occurrences(target.read()) == merged_counts
    expected = [("1", "xy", False), ("2", None, True)]
    assert_same_rows(target.read().select("uuid", "title", "is_active"), expected)
    assert_same_rows(quarantine.read(), STAGED[-1:])


def test_compaction_returns_removed_row_count(staging, target):
    append_staged(staging, target)
    assert (compact_leads(target), compact_leads(target), target.count()) == (2, 0, 3)


def test_promotion_accepts_stored_dates_in_place_of_uploads(
    spark, staging, documents, target, tmp_path
):
    dates = open_document_dates(spark, str(tmp_path))
    for _ in range(2):
        merge_uploads(dates, documents.read())
    assert_same_rows(dates.read(), documents.read().drop("uploaded_at"))
    promote(staging, dates, target, CLOCK)
    assert_same_rows(target.read(), EXISTING_TARGET_ROWS + PROMOTED)
