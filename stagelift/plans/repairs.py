"""Standalone repair jobs that update the staging table in place."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, zeroifnull

from stagelift.events import INFO, WARNING, Listener, RunEvent, RunReporter, new_run_id
from stagelift.functions.times import resolve_as_of
from stagelift.leads import MEETING_DATE_RULE, TEXT_COLUMNS
from stagelift.operators.buckets import BucketedJoiner
from stagelift.operators.dates import DateRule, propose_dates, filter_not_null
from stagelift.operators.nul import count_rows_and_nuls, strip_nul
from stagelift.operators.skew import lookup_join
from stagelift.reports.dating import explain_unmatched
from stagelift.sources.scratch import materialize
from stagelift.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NulReport:
    """Per-column counts of cells with U+0000. ``profile_after`` is None if nothing was cleaned."""

    profile: dict[str, int]
    profile_after: dict[str, int] | None = None

    @property
    def dirty_cells(self) -> int:
        return sum(self.profile.values())

    @property
    def cleaned(self) -> bool:
        return self.dirty_cells > 0

    @property
    def dirty_cells_after(self) -> int | None:
        return None if self.profile_after is None else sum(self.profile_after.values())

    def recounted(self, profile_after: dict[str, int]) -> NulReport:
        """Return a copy with the post-cleaning counts. Remaining NULs only log a warning."""
        report = NulReport(self.profile, profile_after)
        if report.dirty_cells_after:
            log.warning(
                "%d cells still hold U+0000 after cleaning", report.dirty_cells_after
            )
        return report

    def to_dict(self) -> dict[str, Any]:
        return {
            "nul_profile": self.profile,
            "dirty_cells": self.dirty_cells,
            "cleaned": self.cleaned,
            "nul_profile_after": self.profile_after,
            "dirty_cells_after": self.dirty_cells_after,
        }


@dataclass(frozen=True)
class BackfillReport:
    """Row counts for a date backfill.

    ``matched_and_dated`` counts rows that end up with a matching document and a non-null date,
    whether or not the date changed.
    """

    rows_before: int
    rows_after: int
    matched_and_dated: int


def backfill_table(
    table: Table,
    documents: Table,
    as_of: datetime | None = None,
    rule: DateRule = MEETING_DATE_RULE,
) -> BackfillReport:
    """Backfill each row's date from its latest document and return the resulting row counts."""
    snapshot = table.snapshot()
    observation = Observation()
    as_of = resolve_as_of(as_of)
    rows_before = snapshot.rows.count()
    dated_count = count_if(
        col("_proposal.matched") & isnotnull("_proposal.date")
    ).alias("dated")
    with closing(BucketedJoiner(rows_before)) as joiner:
        proposed_df = propose_dates(
            snapshot.rows, documents.read(), rule, as_of, "_proposal", joiner
        )
        if not rows_before:
            return BackfillReport(0, 0, 0)
        backfilled_df = proposed_df.observe(observation, dated_count).withColumn(
            rule.date, col("_proposal.date")
        )
        table.replace(snapshot, backfilled_df.drop("_proposal"))
    report = BackfillReport(rows_before, table.count(), observation.get["dated"])
    log.info("Dated %s: %s", table, report)
    return report


def repair_nul(
    table: Table,
    columns: Sequence[str] = TEXT_COLUMNS,
    listeners: Sequence[Listener] = (),
) -> NulReport:
    """Count cells containing U+0000 and, if any are found, strip it in place and recount."""
    reporter = RunReporter(new_run_id(), table.name, listeners)
    with reporter.doing("nul_found") as event:
        snapshot = table.snapshot()
        report = NulReport(count_rows_and_nuls(snapshot.rows, columns)[1])
        report_nuls(event, report.dirty_cells)
    if report.cleaned:
        with reporter.doing("nul_left") as event:
            table.replace(snapshot, strip_nul(snapshot.rows, columns))
            report = report.recounted(count_rows_and_nuls(table.read(), columns)[1])
            report_nuls(event, report.dirty_cells_after)
    return report


def report_nuls(event: RunEvent, dirty_cells: int) -> None:
    """Record the dirty cell count on the event, at warning level if it is non-zero."""
    event.amount, event.level = dirty_cells, WARNING if dirty_cells else INFO


def relink_urls(staging: Table, documents: Table) -> int:
    """Replace URLs that differ from a document path only by U+0000, spaces or case with that path.

    Run this before a promotion so that these leads' dates can be backfilled too. Returns the
    number of leads updated.
    """
    snapshot = staging.snapshot()
    near_matches_df = filter_not_null(
        explain_unmatched(snapshot.rows, documents.read()), "suggested_path"
    )
    near_matches_df = materialize(near_matches_df, "near-misses")
    (relinked_count,) = near_matches_df.agg(zeroifnull(F.sum("leads"))).first()
    if relinked_count:
        path_lookup_df = near_matches_df.select(
            "pdf_url", col("suggested_path").alias("_path")
        )
        joined_df = lookup_join(snapshot.rows, path_lookup_df, ["pdf_url"])
        relinked_df = joined_df.withColumn(
            "pdf_url", coalesce("_path", "pdf_url")
        ).drop("_path")
        staging.replace(snapshot, relinked_df)
    log.info("Relinked %d leads in %s", relinked_count, staging)
    return relinked_count
