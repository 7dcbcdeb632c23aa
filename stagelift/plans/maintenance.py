"""Maintenance jobs for loaded leads: compaction, deduplication, date refresh and history."""

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from stagelift.functions.times import resolve_as_of
from stagelift.leads import MEETING_DATE_RULE
from stagelift.operators.dates import refresh_stale_dates
from stagelift.operators.nul import strip_nul
from stagelift.operators.versions import deduplicate_versions, build_state_history
from stagelift.sources.tables import Table

log = logging.getLogger(__name__)

HISTORY_COLUMNS = (
    "uuid string, version bigint, status_standardized string, project_value string, "
    "valid_from timestamp, valid_to timestamp"
)


def remove_rows(table: Table, filter_fn: Callable[[DataFrame], DataFrame]) -> int:
    """Overwrite the table with the output of ``filter_fn`` and return the number of rows removed."""
    snapshot = table.snapshot()
    count_before = snapshot.rows.count()
    table.replace(snapshot, filter_fn(snapshot.rows))
    removed_count = count_before - table.count()
    log.info("Removed %d of %d rows from %s", removed_count, count_before, table)
    return removed_count


def compact_table(table: Table) -> None:
    """Compact the small files left by appends into a few large ones, without changing the rows."""
    snapshot = table.snapshot()
    table.replace(snapshot, snapshot.rows)


def compact_leads(target: Table) -> int:
    """Deduplicate leads, keeping the latest row of each, and return the number of rows removed."""
    return remove_rows(
        target, lambda df: deduplicate_versions(df, "uuid", "modified_at")
    )


def resync_dates(
    target: Table, documents: Table, as_of: datetime | None = None
) -> None:
    """Refresh the dates of loaded leads whose document was uploaded after their last change."""
    snapshot = target.snapshot()
    refreshed_df = refresh_stale_dates(
        snapshot.rows,
        documents.read(),
        MEETING_DATE_RULE,
        resolve_as_of(as_of),
        changed_at="modified_at",
        recorded_at="uploaded_at",
    )
    target.replace(snapshot, refreshed_df)


def rebuild_history(staging: Table, target: Table, history: Table) -> None:
    """Overwrite ``history`` with the SCD Type 2 history of standardized status and value per lead."""
    state_cols = ["status_standardized", "project_value"]
    columns = ["uuid", "modified_at", *state_cols]
    versions_df = strip_nul(
        staging.read().select(columns).union(target.read().select(columns))
    )
    history.replace(
        history.snapshot(),
        build_state_history(versions_df, "uuid", "modified_at", state_cols),
    )
