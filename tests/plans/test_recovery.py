"""Tests for event reporting and recovery after interrupted runs or concurrent writes."""

import pytest
from pyspark.sql.types import StructType

from stagelift import Promotion, ResumablePromotion, promote
from stagelift.events import RUN_LOG_COLUMNS, create_run_log_listener
from stagelift.leads import STAGING_SCHEMA, TARGET_SCHEMA
from stagelift.plans.loads import append_missing, undo_append
from stagelift.plans.maintenance import compact_leads, compact_table
from stagelift.plans.repairs import repair_nul
from stagelift.reports.runs import audit_run_sequence
from tests.plans.examples import EXISTING_TARGET_ROWS, CONCURRENT_ROWS, PROMOTED
from tests.support.compare import assert_same_rows
from tests.support.rows import CLOCK, frame, make_target_row, staged


def add_to_target(promotion):
    promotion.target.append(
        frame(promotion.target.spark, CONCURRENT_ROWS, TARGET_SCHEMA)
    )


def rewrite_staging(promotion):
    compact_table(promotion.staging)


def settle_after_interference(promotion, concurrent_write):
    load = promotion.load(CLOCK)
    if concurrent_write:
        concurrent_write(promotion)
    return promotion.settle(load)


@pytest.mark.parametrize(
    "job, disturbance, verdict",
    [
        (Promotion, None, ("matched", "INFO", 4)),
        (Promotion, add_to_target, ("mismatch", "WARNING", 5)),
        (Promotion, rewrite_staging, ("staging_changed", "ERROR", 4)),
        (ResumablePromotion, add_to_target, ("matched", "INFO", 4)),
    ],
)
def test_listener_events_run_log_and_report_are_consistent(
    make_table, staging, documents, target, job, disturbance, verdict
):
    events = []
    run_log = make_table([], StructType.fromDDL(RUN_LOG_COLUMNS))
    listeners = [events.append, create_run_log_listener(run_log)]
    report = settle_after_interference(
        job(staging, documents, target, listeners=listeners), disturbance
    )

    expected_prefix = "started staged dated nul_found nul_left target_before appended target_after".split()
    assert [event.name for event in events] == [
        *expected_prefix,
        report.verdict,
        "completed",
    ]
    assert (events[-2].name, events[-2].level, events[-2].amount) == verdict
    drained = audit_run_sequence(run_log.read()).first().drained
    assert drained == (report.verdict == "matched") == (staging.count() == 0)


def test_nul_repair_recounts_dirty_cells_from_storage(spark, staging):
    def append_corrupt_row(event):
        if event.name == "nul_found":
            # The corrupted ID is synthetic test data.
            staging.append(frame(spark, [staged(uuid="\0")], STAGING_SCHEMA))

    events = []
    assert (
        repair_nul(
            staging, listeners=[append_corrupt_row, events.append]
        ).dirty_cells_after
        == 1
    )
    assert [(event.level, event.amount) for event in events] == [
        ("WARNING", 3),
        ("WARNING", 1),
    ]


@pytest.mark.parametrize("disturbance", [None, add_to_target, rewrite_staging])
def test_append_missing_recovers_from_interruption_or_concurrent_write(
    staging, documents, target, disturbance
):
    promotion = Promotion(staging, documents, target)
    if disturbance:
        settle_after_interference(promotion, disturbance)
    else:
        promotion.load(CLOCK)
    assert append_missing(staging, documents, target, CLOCK).appended == 0
    assert_same_rows(
        target.read(),
        EXISTING_TARGET_ROWS
        + PROMOTED
        + CONCURRENT_ROWS * (disturbance is add_to_target),
    )


def test_mismatched_run_can_be_rolled_back_and_retried(staging, documents, target):
    settle_after_interference(Promotion(staging, documents, target), add_to_target)
    assert undo_append(staging, target) == 4
    assert promote(staging, documents, target, CLOCK).verdict == "matched"
    expected = [
        (lead["uuid"],) for lead in EXISTING_TARGET_ROWS + PROMOTED + CONCURRENT_ROWS
    ]
    assert_same_rows(target.read().select("uuid"), expected)


def test_compaction_removes_duplicates_from_rerun(make_table, documents, target):
    promotion = Promotion(
        make_table([staged(uuid="9")], STAGING_SCHEMA), documents, target
    )
    promotion.load(CLOCK)
    promotion.run(CLOCK)
    compact_leads(target)
    assert_same_rows(target.read(), [*EXISTING_TARGET_ROWS, make_target_row(uuid="9")])
