"""Tests for invariants shared by all jobs that rewrite a table in place."""

import pytest

from stagelift.leads import STAGING_SCHEMA
from stagelift.plans.loads import append_and_deactivate, undo_append, upsert_staged
from stagelift.plans.maintenance import compact_leads, resync_dates
from stagelift.plans.repairs import backfill_table, relink_urls, repair_nul
from tests.plans.examples import EXISTING_TARGET_ROWS, MAY, OLD, STAGED
from tests.support.compare import assert_same_rows
from tests.support.rows import CLOCK, inject_failure, make_target_row


def test_failed_write_causes_no_data_loss(
    make_table, staging, documents, target, monkeypatch
):
    def inject_write_failure(table):
        original_write = table.write_folder
        monkeypatch.setattr(
            table, "write_folder", lambda df: original_write(inject_failure(df))
        )

    inject_write_failure(staging)
    inject_write_failure(target)
    jobs = [
        (backfill_table, staging, documents),
        (repair_nul, staging),
        (relink_urls, staging, documents),
        (resync_dates, target, documents),
        (compact_leads, target),
        (undo_append, staging, target),
        (append_and_deactivate, staging, target),
        (upsert_staged, staging, target, make_table([], STAGING_SCHEMA)),
    ]
    for job, *tables in jobs:
        with pytest.raises(Exception, match="broken"):
            job(*tables)
    assert_same_rows(staging.read(), STAGED)
    assert_same_rows(target.read(), EXISTING_TARGET_ROWS)


def test_resync_updates_only_leads_older_than_upload_and_is_idempotent(
    make_table, documents, target
):
    leads = [
        make_target_row(pdf_url="a.pdf", meeting_date=OLD, modified_at=ts)
        for ts in (OLD, MAY, None)
    ]
    table = make_table(leads, target.schema)
    for _ in range(2):
        resync_dates(table, documents, CLOCK)
        assert_same_rows(table.read(), [{**leads[0], "meeting_date": MAY}, *leads[1:]])
