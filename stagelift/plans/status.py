"""Health check that reports whether a table is readable and how many rows it contains."""

import logging
from dataclasses import dataclass
from datetime import datetime

from stagelift.functions.times import resolve_as_of
from stagelift.sources.tables import Table

log = logging.getLogger(__name__)

STATUS_COLUMNS = (
    "table_name string, status string, connected boolean, total_leads bigint, error string, "
    "last_check timestamp"
)


@dataclass(frozen=True)
class TableStatus:
    """Health check result: ``ready`` with the row count, or ``error`` with the error message."""

    table_name: str
    status: str
    connected: bool
    total_leads: int | None
    error: str | None
    last_check: datetime


def table_status(table: Table, as_of: datetime | None = None) -> TableStatus:
    """Return the table's status and current row count. Errors are returned, not raised."""
    checked_at = resolve_as_of(as_of)
    try:
        return TableStatus(table.name, "ready", True, table.count(), None, checked_at)
    except Exception as error:
        error_message = str(error) or type(error).__name__
        log.error("%s cannot be read: %s", table, error_message)
        return TableStatus(table.name, "error", False, None, error_message, checked_at)
