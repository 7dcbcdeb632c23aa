"""A promotion that resumes after interruption and tolerates concurrent writers on both tables."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from stagelift.errors import ConcurrentModificationError, UnsupportedRewriteError
from stagelift.operators.counts import MATCHED, Reconciliation
from stagelift.operators.nul import count_rows_and_nuls
from stagelift.plans.promotion import PendingLoad, Promotion, PromotionReport
from stagelift.plans.repairs import NulReport
from stagelift.sources.versioned import ProgressMarker, VersionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ResumablePromotion(Promotion):
    """Promotes staged rows between two versioned tables with exactly-once semantics.

    The append commits a progress marker atomically with its rows, and ``settle`` commits the run
    id to staging. A run recorded in the target but not in staging was interrupted between the two
    commits. The next start completes it with the original ``as_of`` and appends nothing.

    Reconciliation compares the staged count with the rows written by this run's append, so other
    jobs may write to the target concurrently. Rows added to staging during the run are retained.
    """

    staging: VersionedTable
    target: VersionedTable

    def __post_init__(self) -> None:
        for table in (self.staging, self.target):
            if not isinstance(table, VersionedTable):
                raise UnsupportedRewriteError(
                    f"{table.name} must be versioned for a run to be resumable"
                )

    def run(self, as_of: datetime | None = None) -> PromotionReport:
        """Resume the interrupted run if there is one; otherwise start a new run."""
        return self.settle(self.stopped_load() or self.load(as_of))

    def stopped_load(self) -> PendingLoad | None:
        """Recover the appended but unsettled load, if any, from the stored table state."""
        progress = self.target.note(self._writer)
        if self._is_settled(progress):
            return None
        log.info(
            "Run %d was stopped after its append and is resumed", progress["run_id"]
        )
        as_of = datetime.fromisoformat(progress["as_of"])
        snapshot = self.staging.snapshot(progress["staging_version"])
        repaired_df = self.rules.repair(snapshot.rows, self.documents.read(), as_of)
        nul_report = NulReport(progress["nul_profile"])
        if nul_report.cleaned:
            appended_df = self.target.read_folders([progress["folder"]])
            nul_report = nul_report.recounted(
                count_rows_and_nuls(appended_df, self.rules.text_columns)[1]
            )
        staged_count = progress["staged"]
        target_before = progress["target_before"]
        return PendingLoad(
            progress["run_id"],
            as_of,
            snapshot,
            repaired_df,
            staged_count,
            nul_report,
            target_before,
        )

    @property
    def _writer(self) -> str:
        return f"promotion from {self.staging.identity} to {self.target.identity}"

    def _is_settled(
        self, progress: dict | None, staging_version: int | None = None
    ) -> bool:
        """Return whether staging has settled the run recorded in the target's progress marker.

        Checks ``staging_version`` if given, otherwise the current version.
        """
        version = self.staging.version(staging_version)
        return progress is None or version.notes.get(self._writer) == progress["run_id"]

    def _append(self, df: DataFrame, load: PendingLoad) -> None:
        previous_progress = self.target.note(self._writer)
        if not self._is_settled(previous_progress, load.snapshot.version):
            raise ConcurrentModificationError(
                f"Run {previous_progress['run_id']} has already appended these rows"
            )
        folder = self.target.write_folder(df)
        progress = {
            "run_id": load.run_id,
            "as_of": load.as_of.isoformat(),
            "staging_version": load.snapshot.version,
            "staged": load.staged,
            "nul_profile": load.nuls.profile,
            "target_before": load.target_before,
            "folder": folder,
        }
        self.target.publish(
            add=[folder], note=ProgressMarker(self._writer, progress, previous_progress)
        )

    def _reconcile(self, load: PendingLoad) -> Reconciliation:
        progress = self.target.note(self._writer)
        is_current_run = progress is not None and progress["run_id"] == load.run_id
        appended_count = (
            self.target.read_folders([progress["folder"]]).count()
            if is_current_run
            else 0
        )
        target_after = self.target.count()
        concurrent_row_delta = target_after - load.target_before - appended_count
        return Reconciliation(
            load.staged, load.target_before, target_after, concurrent_row_delta
        )

    def _settle_staging(self, load: PendingLoad, verdict: str) -> None:
        previous_run_id = self.staging.version(load.snapshot.version).notes.get(
            self._writer
        )
        marker = ProgressMarker(self._writer, load.run_id, previous_run_id)
        try:
            if verdict == MATCHED:
                self.staging.truncate(load.snapshot, marker)
            else:
                self.staging.replace(load.snapshot, load.repaired, marker)
        except ConcurrentModificationError:
            # Another job rewrote the staged rows. Mark the run as settled without truncating
            # staging; otherwise it could never complete.
            self.staging.publish(note=marker)
            raise
