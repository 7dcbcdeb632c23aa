from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta

import pytest

from stagelift import (
    LEAD_RULES,
    LoadRules,
    ParquetFolder,
    ResumablePromotion,
    VersionedTable,
)
from stagelift.errors import ConcurrentModificationError, UnsupportedRewriteError
from stagelift.leads import STAGING_SCHEMA, TARGET_SCHEMA
from stagelift.plans.repairs import repair_nul
from tests.plans.examples import (
    EXISTING_TARGET_ROWS,
    CONCURRENT_ROWS,
    PROMOTED,
    REPAIRED,
    STAGED,
)
from tests.support.compare import assert_same_rows
from tests.support.rows import CLOCK, frame, make_target_row, staged


class LossyRules(LoadRules):
    def widen(self, df, target):
        return super().widen(df, target).where("uuid IS NOT NULL")


@pytest.fixture
def start(spark, staging, documents, target):
    """Return a factory that rebuilds the job from table paths to simulate a process restart."""
    return lambda: ResumablePromotion(
        VersionedTable(spark, staging.name),
        documents,
        VersionedTable(spark, target.name),
    )


def test_restart_resumes_interrupted_run_with_original_as_of_time(
    start, staging, target
):
    interrupted_load = start().load(CLOCK)
    assert_same_rows(staging.read(), STAGED)
    assert_same_rows(target.read(), EXISTING_TARGET_ROWS + PROMOTED)

    report = start().run(CLOCK + timedelta(days=9))
    assert (report.run_id, report.as_of, report.verdict) == (
        interrupted_load.run_id,
        CLOCK,
        "matched",
    )
    assert (report.nuls, report.staging_left) == (interrupted_load.nuls, 0)

    versions = staging.version(), target.version()
    assert start().run().counts.staged == 0
    assert (staging.version(), target.version()) == versions
    assert_same_rows(target.read(), EXISTING_TARGET_ROWS + PROMOTED)


def test_resume_preserves_rows_written_during_interruption(
    spark, start, staging, target
):
    start().load(CLOCK)
    staging.append(frame(spark, [staged(uuid="late")], STAGING_SCHEMA))
    target.append(frame(spark, CONCURRENT_ROWS, TARGET_SCHEMA))

    report = start().run()
    assert (report.verdict, report.counts.outside_rows, report.staging_left) == (
        "matched",
        1,
        1,
    )
    assert start().run().counts.added == 1
    assert_same_rows(
        target.read(),
        EXISTING_TARGET_ROWS
        + PROMOTED
        + CONCURRENT_ROWS
        + [make_target_row(uuid="late")],
    )


def test_promotion_is_exactly_once_with_concurrent_writers(
    spark, start, staging, target
):
    new_leads = [staged(uuid=f"new {number}") for number in range(8)]

    def append_row_by_row(table, rows, schema):
        for row in rows:
            table.append(frame(spark, [row], schema))

    with ThreadPoolExecutor() as pool:
        writers = [
            pool.submit(append_row_by_row, staging, new_leads, STAGING_SCHEMA),
            pool.submit(append_row_by_row, target, CONCURRENT_ROWS * 8, TARGET_SCHEMA),
        ]
        while not all(writer.done() for writer in writers):
            assert start().run(CLOCK).verdict == "matched"
    assert start().run(CLOCK).staging_left == 0
    assert_same_rows(
        target.read(),
        EXISTING_TARGET_ROWS
        + PROMOTED
        + CONCURRENT_ROWS * 8
        + [make_target_row(**lead) for lead in new_leads],
    )


def test_second_job_instance_cannot_append_same_rows(start, target):
    start().load(CLOCK)
    with pytest.raises(ConcurrentModificationError):
        start().load(CLOCK)
    assert_same_rows(target.read(), EXISTING_TARGET_ROWS + PROMOTED)


def test_concurrent_append_does_not_mask_dropped_row(spark, start, staging, target):
    replace(start(), rules=LossyRules(**vars(LEAD_RULES))).load(CLOCK)
    target.append(frame(spark, CONCURRENT_ROWS, TARGET_SCHEMA))
    report = start().run()
    assert (report.verdict, report.counts.added) == ("mismatch", 3)
    assert_same_rows(staging.read(), REPAIRED)
    assert start().stopped_load() is None


def test_run_ends_with_staging_changed_after_staging_rewrite(start, staging):
    start().load(CLOCK)
    repair_nul(staging)
    report = start().run()
    assert (report.verdict, report.staging_left) == ("staging_changed", len(STAGED))
    assert start().stopped_load() is None


def test_both_tables_must_be_versioned(spark, staging, documents):
    with pytest.raises(UnsupportedRewriteError):
        ResumablePromotion(staging, documents, ParquetFolder(spark, "/plain/target"))
