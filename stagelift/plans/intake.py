"""Ingestion and validation. Invalid messages and leads are quarantined, never dropped."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, count_if, isnull, lit, when
from pyspark.sql.types import StructType

from stagelift.errors import CountMismatchError
from stagelift.functions.text import has_text
from stagelift.functions.times import is_too_far_ahead, resolve_as_of
from stagelift.leads import LEAD_RULES
from stagelift.operators.prefilter import prefilter_by_keys
from stagelift.operators.skew import lookup_join
from stagelift.plans.promotion import PromotionReport
from stagelift.plans.resumable import ResumablePromotion
from stagelift.sources.json_feed import LOADED, decode_messages
from stagelift.sources.scratch import materialize
from stagelift.sources.tables import Table
from stagelift.sources.versioned import ProgressMarker, VersionedTable

log = logging.getLogger(__name__)

BAD_MESSAGE_COLUMNS = (
    "message_id bigint, sent_at timestamp, payload string, outcome string"
)

_DELIVERIES = "feed deliveries"


@dataclass(frozen=True)
class ValidationReport:
    """Counts of staged, accepted and quarantined leads."""

    staged: int
    accepted: int
    quarantined: int


@dataclass(frozen=True)
class IngestReport:
    """Distinct message counts for one run, and the result of promoting the valid messages."""

    promoted: int
    quarantined: int
    seen_before: int
    promotion: PromotionReport


def load_feed(
    messages_df: DataFrame, staging: Table, quarantine: Table, inbox_path: str
) -> DataFrame:
    """Stage valid messages and quarantine the rest, deduplicating across calls.

    New messages are decoded and persisted to a table at ``inbox_path`` before they are routed, so
    the next call can complete an interrupted one. Returns one row per new message with its
    ``outcome`` and the staging columns.
    """
    schema = staging.schema
    metadata_schema = StructType.fromDDL(f"delivery bigint, {BAD_MESSAGE_COLUMNS}")
    inbox = VersionedTable.open_or_create(
        staging.spark, inbox_path, StructType([*metadata_schema, *schema])
    )
    last_delivery_id = inbox.note(_DELIVERIES)
    delivery_id = (last_delivery_id or 0) + 1
    is_valid = col("outcome") == LOADED

    # Redelivered messages are identical, so a whole-row distinct deduplicates them without a sort.
    new_df = messages_df.select("message_id", "sent_at", "payload").distinct()
    if last_delivery_id:
        seen_ids_df = prefilter_by_keys(
            inbox.read().select("message_id"), messages_df, ["message_id"]
        )
        new_df = new_df.join(seen_ids_df, "message_id", "anti")
    inbox_cols = {
        "payload": when(~is_valid, col("payload")),
        "delivery": lit(delivery_id),
    }
    inbox.append(
        decode_messages(new_df, schema).withColumns(inbox_cols),
        ProgressMarker(_DELIVERIES, delivery_id, last_delivery_id),
    )

    inbox_df = inbox.read()
    _append_pending_deliveries(
        inbox, inbox_df.where(~is_valid), delivery_id, quarantine
    )
    _append_pending_deliveries(inbox, inbox_df.where(is_valid), delivery_id, staging)
    received_df = inbox_df.where(col("delivery") == delivery_id)
    return received_df.select("message_id", "outcome", *schema.names)


def ingest_feed(
    messages_df: DataFrame,
    promotion: ResumablePromotion,
    quarantine: Table,
    inbox_path: str,
    as_of: datetime | None = None,
) -> IngestReport:
    """Load messages through staging into the target. Retries and replays are idempotent."""
    if interrupted_load := promotion.stopped_load():
        promotion.settle(interrupted_load)
    received_df = load_feed(messages_df, promotion.staging, quarantine, inbox_path)
    new_count, valid_count = received_df.agg(
        count("*"), count_if(col("outcome") == LOADED)
    ).first()
    distinct_count = messages_df.select("message_id").distinct().count()
    report = IngestReport(
        valid_count,
        new_count - valid_count,
        distinct_count - new_count,
        promotion.run(as_of),
    )
    log.info(
        "Ingested %d new messages of %d, of which %d are good",
        new_count,
        distinct_count,
        valid_count,
    )
    return report


def _append_pending_deliveries(
    inbox: VersionedTable, df: DataFrame, delivery_id: int, table: Table
) -> None:
    """Append all deliveries up to and including ``delivery_id`` not yet written to ``table``.

    A versioned table commits its progress marker atomically with the rows. For other tables the
    marker is a separate commit, so a failure between the two causes duplicates on retry.
    """
    is_atomic = isinstance(table, VersionedTable)
    writer_id = f"feed {inbox.identity}" if is_atomic else f"feed to {table.name}"
    last_committed_id = (table if is_atomic else inbox).note(writer_id)
    pending_df = df.where(
        col("delivery").between((last_committed_id or 0) + 1, delivery_id)
    )
    pending_df = pending_df.select(table.schema.names)
    marker = ProgressMarker(writer_id, delivery_id, last_committed_id)
    if is_atomic:
        table.append(pending_df, marker)
    else:
        table.append(pending_df)
        inbox.publish(note=marker)


def validate_leads(
    staged_df: DataFrame,
    documents_df: DataFrame,
    agencies_df: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Repair the leads and add ``reasons``: the comma-separated failed checks, empty if valid."""
    agency_lookup_df = agencies_df.select("agency_id", lit(True).alias("_registered"))
    repaired_df = LEAD_RULES.repair(staged_df, documents_df, as_of)
    joined_df = lookup_join(
        repaired_df,
        agency_lookup_df,
        ["agency_id"],
        keys_like=LEAD_RULES.clean(staged_df),
    )
    failure_conditions = {
        "no_uuid": ~has_text("uuid"),
        "unknown_agency": isnull("_registered"),
        "no_date": isnull("meeting_date"),
        "future_date": is_too_far_ahead(col("meeting_date"), as_of),
    }
    reasons = concat_ws(
        ",",
        *(when(condition, reason) for reason, condition in failure_conditions.items()),
    )
    return joined_df.withColumn("reasons", reasons).drop("_registered")


def validate_and_route_leads(
    staging: Table,
    documents: Table,
    agencies: Table,
    accepted: Table,
    quarantine: Table,
    as_of: datetime | None = None,
) -> ValidationReport:
    """Append valid repaired leads to ``accepted``, and the rest with reasons to ``quarantine``."""
    staged_df = staging.read()
    validated_df = validate_leads(
        staged_df, documents.read(), agencies.read(), resolve_as_of(as_of)
    )
    valid_df, invalid_df = _split_valid_invalid(validated_df)
    report = ValidationReport(
        staged_df.count(),
        _append_and_count(accepted, valid_df),
        _append_and_count(quarantine, invalid_df),
    )
    if report.accepted + report.quarantined != report.staged:
        raise CountMismatchError(
            f"The gate on {staging.name} does not add up: {report}"
        )
    log.info("Gated %s: %s", staging, report)
    return report


def release_quarantined(
    quarantine: Table,
    documents: Table,
    agencies: Table,
    accepted: Table,
    as_of: datetime | None = None,
) -> int:
    """Revalidate quarantined leads, move the valid ones to ``accepted``, and return their count.

    A lead can become valid once its document or agency is registered, or its date is no longer too
    far ahead. Leads are appended before they are removed from quarantine, so a failure can cause
    duplicates but not data loss.
    """
    snapshot = quarantine.snapshot()
    validated_df = validate_leads(
        snapshot.rows, documents.read(), agencies.read(), resolve_as_of(as_of)
    )
    valid_df, invalid_df = _split_valid_invalid(validated_df)
    released_count = _append_and_count(accepted, valid_df)
    quarantine.replace(snapshot, invalid_df)
    log.info("Released %d leads from %s", released_count, quarantine)
    return released_count


def _split_valid_invalid(validated_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into valid leads and invalid leads with reasons, evaluating ``validated_df`` once."""
    validated_df = materialize(validated_df, "judged-leads")
    is_valid = col("reasons") == ""
    return validated_df.where(is_valid).drop("reasons"), validated_df.where(~is_valid)


def _append_and_count(table: Table, df: DataFrame) -> int:
    """Append ``df`` and return the increase in the table's row count."""
    count_before = table.count()
    table.append(df)
    return table.count() - count_before
