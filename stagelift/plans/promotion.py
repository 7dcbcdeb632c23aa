"""The promotion job: repair staged rows, append to the target, reconcile, and truncate staging."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from stagelift.errors import ConcurrentModificationError
from stagelift.events import (
    ERROR,
    INFO,
    WARNING,
    Listener,
    RunReporter,
    Step,
    new_run_id,
)
from stagelift.functions.times import resolve_as_of
from stagelift.leads import LEAD_RULES
from stagelift.operators.buckets import BucketedJoiner
from stagelift.operators.conform import require_columns
from stagelift.operators.counts import MATCHED, Reconciliation
from stagelift.operators.dates import backfill_dates
from stagelift.operators.nul import count_rows_and_nuls
from stagelift.operators.repair import LoadRules
from stagelift.plans.repairs import NulReport, report_nuls
from stagelift.sources.tables import Snapshot, Table

log = logging.getLogger(__name__)

# Verdict for a run that appended its rows but detected a concurrent write to staging. Staging is
# left unrepaired, so recover with ``append_missing``; rolling back the append would not work.
STAGING_CHANGED = "staging_changed"


@dataclass
class PendingLoad:
    """State of a run that has appended its rows but has not yet been reconciled."""

    run_id: int
    as_of: datetime
    snapshot: Snapshot
    repaired: DataFrame
    staged: int
    nuls: NulReport
    target_before: int
    buckets: BucketedJoiner = field(default_factory=BucketedJoiner)


@dataclass(frozen=True)
class PromotionReport:
    """Run result. Its rows were removed from staging if and only if ``verdict`` is ``matched``."""

    run_id: int
    as_of: datetime
    nuls: NulReport
    counts: Reconciliation
    verdict: str
    staging_left: int

    def to_dict(self) -> dict[str, Any]:
        return {
            "run_id": self.run_id,
            "as_of": self.as_of,
            **self.nuls.to_dict(),
            **self.counts.to_dict(),
            "verdict": self.verdict,
            "staging_left": self.staging_left,
        }


@dataclass(frozen=True)
class Promotion:
    """Promotes rows from ``staging`` to ``target``, backfilling dates from ``documents``.

    Backfilling, cleaning and conforming to the target schema form one Spark plan, so a successful
    run buckets and writes the staged rows once. The append is not idempotent and is never rolled
    back: after a count mismatch or a post-append failure, the next run appends the same rows again.
    :class:`ResumablePromotion` avoids these duplicates.
    """

    staging: Table
    documents: Table
    target: Table
    rules: LoadRules = LEAD_RULES
    listeners: Sequence[Listener] = ()

    def run(self, as_of: datetime | None = None) -> PromotionReport:
        """Run all steps. Failures raise and leave staging unchanged; mismatches are reported."""
        return self.settle(self.load(as_of))

    def load(self, as_of: datetime | None = None) -> PendingLoad:
        """Count, repair and append the staged rows without modifying staging."""
        as_of, run_id = resolve_as_of(as_of), new_run_id()
        reporter = RunReporter(run_id, self.target.name, self.listeners)
        log.info(
            "Run %d promotes %s to %s as of %s",
            run_id,
            self.staging,
            self.target,
            as_of,
        )
        reporter.tell("started")

        with reporter.doing("staged", Step.COUNT_STAGING) as event:
            self.staging.require_rewritable()
            snapshot = self.staging.snapshot()
            require_columns(
                snapshot.rows.columns, self.rules.copied_columns, "The staged rows"
            )
            # The date backfill does not modify text, so one scan can count both rows and NULs.
            staged_count, nul_profile = count_rows_and_nuls(
                snapshot.rows, self.rules.text_columns
            )
            event.amount = staged_count

        with reporter.doing("dated", Step.SET_DATES):
            documents_df = self.documents.read()
            joiner = BucketedJoiner(staged_count)
            backfilled_df = backfill_dates(
                snapshot.rows, documents_df, self.rules.dates, as_of, joiner
            )

        nul_report = NulReport(nul_profile)
        with reporter.doing("nul_found", Step.HANDLE_NULS) as event:
            repaired_df = (
                self.rules.clean(backfilled_df) if nul_report.cleaned else backfilled_df
            )
            report_nuls(event, nul_report.dirty_cells)
            if nul_report.cleaned:
                cleaned_df = self.rules.clean(snapshot.rows)
                nul_report = nul_report.recounted(
                    count_rows_and_nuls(cleaned_df, self.rules.text_columns)[1]
                )
        if nul_report.cleaned:
            with reporter.doing("nul_left") as event:
                report_nuls(event, nul_report.dirty_cells_after)

        with reporter.doing("target_before", Step.COUNT_TARGET) as event:
            target_before = event.amount = self.target.count()

        load = PendingLoad(
            run_id,
            as_of,
            snapshot,
            repaired_df,
            staged_count,
            nul_report,
            target_before,
            joiner,
        )
        with reporter.doing("appended", Step.APPEND):
            if staged_count:
                self._append(self.rules.widen(repaired_df, self.target.schema), load)
        return load

    def settle(self, load: PendingLoad) -> PromotionReport:
        """Reconcile counts. Truncate staging on a match, else overwrite it with the repaired rows."""
        reporter = RunReporter(load.run_id, self.target.name, self.listeners)

        with reporter.doing("target_after", Step.RECOUNT_TARGET) as event:
            counts = self._reconcile(load)
            # Exclude rows attributed to other writers so the logged counts agree with the verdict.
            event.amount = counts.target_after - counts.outside_rows

        with reporter.doing(counts.verdict, Step.SETTLE_STAGING) as event:
            event.amount, event.level = counts.added, (
                INFO if event.name == MATCHED else WARNING
            )
            try:
                if load.staged:
                    self._settle_staging(load, counts.verdict)
            except ConcurrentModificationError as exc:
                event.name, event.level, event.error_text = (
                    STAGING_CHANGED,
                    ERROR,
                    str(exc),
                )
            verdict = event.name
            remaining_count = self.staging.count()

        load.buckets.close()
        reporter.tell("completed")
        level = logging.INFO if verdict == MATCHED else logging.WARNING
        message = "Run %d ended, %s: %d rows staged, %d added, %d left in staging"
        log.log(
            level,
            message,
            load.run_id,
            verdict,
            load.staged,
            counts.added,
            remaining_count,
        )
        return PromotionReport(
            load.run_id, load.as_of, load.nuls, counts, verdict, remaining_count
        )

    def _append(self, df: DataFrame, load: PendingLoad) -> None:
        self.target.append(df)

    def _reconcile(self, load: PendingLoad) -> Reconciliation:
        return Reconciliation(load.staged, load.target_before, self.target.count())

    def _settle_staging(self, load: PendingLoad, verdict: str) -> None:
        if verdict == MATCHED:
            self.staging.truncate(load.snapshot)
        else:
            self.staging.replace(load.snapshot, load.repaired)


def promote(
    staging: Table, documents: Table, target: Table, as_of: datetime | None = None
) -> PromotionReport:
    """Run one :class:`Promotion` of the staged leads, checking dates at ``as_of`` (default: now)."""
    return Promotion(staging, documents, target).run(as_of)
