"""Append, upsert and roll back staged leads without running a full promotion."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Observation
from pyspark.sql.functions import col, count_if

from stagelift.errors import CountMismatchError
from stagelift.functions.text import has_text
from stagelift.functions.times import resolve_as_of
from stagelift.leads import LEAD_RULES
from stagelift.operators.bags import flag_rows_in, subtract_multiset
from stagelift.operators.counts import MATCHED, Reconciliation
from stagelift.operators.repair import LoadRules
from stagelift.operators.versions import deactivate_superseded, upsert
from stagelift.plans.maintenance import remove_rows
from stagelift.sources.tables import Snapshot, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AppendMissingReport:
    """Counts of rows staged, appended, and skipped because they were already in the target."""

    staged: int
    appended: int
    skipped: int


def append_staged(
    staging: Table, target: Table, rules: LoadRules = LEAD_RULES
) -> Reconciliation:
    """Append the staged rows without repair, and reconcile the target counts before and after."""
    staged_df = staging.read()
    conformed_df = rules.widen(staged_df, target.schema)
    target_before = target.count()
    target.append(conformed_df)
    counts = Reconciliation(staged_df.count(), target_before, target.count())
    log.info("Appended %s to %s: %s", staging, target, counts.to_dict())
    return counts


def drain_if_matched(
    staging: Table, loaded_snapshot: Snapshot, counts: Reconciliation
) -> bool:
    """Remove the loaded rows from staging if the counts match, and return whether they matched."""
    if counts.verdict != MATCHED:
        log.warning("%s is kept: %s", staging, counts.to_dict())
        return False
    staging.truncate(loaded_snapshot)
    return True


def append_missing(
    staging: Table,
    documents: Table,
    target: Table,
    as_of: datetime | None = None,
    rules: LoadRules = LEAD_RULES,
) -> AppendMissingReport:
    """Complete a partial load: repair the staged rows and append those missing from the target.

    The comparison excludes the date, which an earlier run may have set with a different ``as_of``.
    """
    staged_df = staging.read()
    target_df = target.read()
    compare_cols = [name for name in rules.copied_columns if name != rules.dates.date]
    repaired_df = rules.repair(staged_df, documents.read(), resolve_as_of(as_of))
    flagged_df = flag_rows_in(
        repaired_df, target_df, compare_cols, "_held", rows_like=rules.clean(staged_df)
    )
    observation = Observation()
    missing_df = flagged_df.observe(
        observation, count_if("_held").alias("skipped")
    ).where(~col("_held"))

    staged_count = staged_df.count()
    target_before = target_df.count()
    if not staged_count:
        return AppendMissingReport(0, 0, 0)
    target.append(rules.widen(missing_df, target_df.schema))
    report = AppendMissingReport(
        staged_count, target.count() - target_before, observation.get["skipped"]
    )
    if report.appended + report.skipped != report.staged:
        raise CountMismatchError(
            f"The top-up of {target.name} does not add up: {report}"
        )
    log.info("Topped up %s: %s", target, report)
    return report


def undo_append(staging: Table, target: Table, rules: LoadRules = LEAD_RULES) -> int:
    """Roll back a load whose rows are still staged, and return the number of rows removed.

    Each staged row removes at most one identical target row, so pre-existing copies are preserved.
    """
    appended_df = rules.widen(staging.read(), target.schema)
    return remove_rows(
        target, lambda target_df: subtract_multiset(target_df, appended_df)
    )


def upsert_staged(staging: Table, target: Table, set_aside: Table) -> None:
    """Upsert the cleaned staged leads into the target by uuid, ignoring stale versions.

    Leads without a uuid cannot be merged and are appended to ``set_aside`` unless already present.
    """
    cleaned_df = LEAD_RULES.clean(staging.read()).select(*LEAD_RULES.copied_columns)
    set_aside.append(
        subtract_multiset(cleaned_df.where(~has_text("uuid")), set_aside.read())
    )
    snapshot = target.snapshot()
    merged_df = upsert(
        snapshot.rows, cleaned_df, "uuid", "modified_at", LEAD_RULES.constants
    )
    target.replace(snapshot, merged_df)


def append_and_deactivate(staging: Table, target: Table) -> None:
    """Append the cleaned staged leads and deactivate every row superseded by a newer version."""
    new_df = LEAD_RULES.widen(LEAD_RULES.clean(staging.read()), target.schema)
    snapshot = target.snapshot()
    combined_df = snapshot.rows.unionByName(new_df)
    target.replace(
        snapshot, deactivate_superseded(combined_df, "uuid", "modified_at", "is_active")
    )
