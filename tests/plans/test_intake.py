import json
import re
from contextlib import suppress
from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from stagelift import ResumablePromotion, VersionedTable
from stagelift.leads import STAGING_COLUMNS, STAGING_SCHEMA, TEXT_COLUMNS
from stagelift.plans.intake import (
    BAD_MESSAGE_COLUMNS,
    ValidationReport,
    validate_and_route_leads,
    ingest_feed,
    load_feed,
    release_quarantined,
)
from stagelift.plans.queries import load_feed_into_staging
from tests.plans.examples import EXISTING_TARGET_ROWS, MAY, STAGED
from tests.support.compare import assert_same_rows, read_table_records
from tests.support.rows import (
    CLOCK,
    HORIZON,
    MICROSECOND,
    frame,
    make_target_row,
    staged,
)

QUARANTINE_SCHEMA = StructType([*STAGING_SCHEMA]).add("reasons", "string")


def parse_timestamp_in_python(text):
    with suppress(ValueError):
        if re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?Z", text):
            return datetime.fromisoformat(text)
    return None


def decode_in_python(payload):
    try:
        fields = json.loads(payload or "")
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return "bad_json", staged()
    lead = {}
    for name, value in fields.items():
        if value is None or name not in STAGING_COLUMNS:
            continue
        if name in TEXT_COLUMNS:
            lead[name] = value if isinstance(value, str) else json.dumps(value)
        elif timestamp := parse_timestamp_in_python(str(value)):
            lead[name] = timestamp
        else:
            return "bad_time", staged()
    return "loaded", staged(**lead)


def test_feed_decoding_matches_python_json_module(dataset):
    messages = read_table_records(dataset.folder, "lead_feed")
    decoded = {row["message_id"]: decode_in_python(row["payload"]) for row in messages}
    expected = [
        (key, outcome, *lead.values()) for key, (outcome, lead) in decoded.items()
    ]
    assert_same_rows(load_feed_into_staging(*dataset), expected)


def test_messages_are_staged_or_quarantined_once(spark, make_table, staging, tmp_path):
    # The messages are synthetic test data.
    valid = '{"uuid": "new"}'
    truncated = '{"uuid": '
    bad_time = '{"created_at": "soon"}'
    messages = [
        (1, CLOCK, valid),
        (2, CLOCK, valid),
        (3, CLOCK, truncated),
        (4, CLOCK, bad_time),
    ] * 2
    messages = frame(
        spark, messages, "message_id long, sent_at timestamp, payload string"
    )
    quarantine = make_table([], BAD_MESSAGE_COLUMNS)
    load_counts = [
        load_feed(messages, staging, quarantine, str(tmp_path)).count()
        for _ in range(2)
    ]
    assert load_counts == [4, 0]
    assert_same_rows(staging.read(), STAGED + [staged(uuid="new")] * 2)
    assert_same_rows(
        quarantine.read(),
        [(3, CLOCK, truncated, "bad_json"), (4, CLOCK, bad_time, "bad_time")],
    )


@pytest.mark.parametrize("writes", [1, 2, 3, 4])
def test_ingest_is_exactly_once_when_interrupted_after_any_write(
    spark, make_table, documents, target, tmp_path, writes
):
    # The messages are synthetic test data.
    rows = [(1, CLOCK, '{"uuid": "a"}'), (2, CLOCK, "{"), (3, CLOCK, '{"uuid": "a"}')]
    feed_df = frame(
        spark, rows * 2, "message_id long, sent_at timestamp, payload string"
    )
    promotion = ResumablePromotion(make_table([], STAGING_SCHEMA), documents, target)
    job_args = promotion, make_table([], BAD_MESSAGE_COLUMNS), str(tmp_path), CLOCK
    original_publish = VersionedTable.publish
    published = []

    def publish_and_fail_after_nth_write(table, *args, **kwargs):
        published.append(original_publish(table, *args, **kwargs))
        if len(published) == writes:
            raise ConnectionError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(VersionedTable, "publish", publish_and_fail_after_nth_write)
        ingest_feed(feed_df.where("message_id < 3"), *job_args)
    report = ingest_feed(feed_df, *job_args)
    assert (
        report.promoted,
        report.quarantined,
        report.seen_before,
        job_args[1].count(),
    ) == (1, 0, 2, 1)
    assert_same_rows(
        target.read(), EXISTING_TARGET_ROWS + [make_target_row(uuid="a")] * 2
    )


def test_validation_routes_full_rows_to_accepted_or_quarantine(make_table, documents):
    # The corrupted text is synthetic test data.
    valid_lead = staged(uuid="1", agency_id="AG\0", pdf_url="a.pdf", title="kept\0")
    invalid_lead = staged(
        uuid="\0", agency_id="ag", meeting_date=HORIZON + MICROSECOND, title="too"
    )
    staging = make_table([valid_lead, valid_lead, invalid_lead], STAGING_SCHEMA)
    agencies = make_table([("AG",)], "agency_id string")
    accepted = make_table([staged()], STAGING_SCHEMA)
    quarantine = make_table([], QUARANTINE_SCHEMA)

    report = validate_and_route_leads(
        staging, documents, agencies, accepted, quarantine, CLOCK
    )
    assert report == ValidationReport(staged=3, accepted=2, quarantined=1)
    repaired = {**valid_lead, "agency_id": "AG", "title": "kept", "meeting_date": MAY}
    assert_same_rows(accepted.read(), [staged(), repaired, repaired])
    reasons = "no_uuid,unknown_agency,future_date"
    assert_same_rows(
        quarantine.read(), [{**invalid_lead, "uuid": "", "reasons": reasons}]
    )


def test_quarantined_lead_is_released_after_agency_is_registered(make_table, documents):
    fixable_lead = staged(uuid="1", agency_id="AG", meeting_date=MAY)
    invalid_lead = staged(agency_id="AG")
    quarantined_rows = [
        {**lead, "reasons": "unknown_agency"} for lead in (fixable_lead, invalid_lead)
    ]
    quarantine = make_table(quarantined_rows, QUARANTINE_SCHEMA)
    accepted = make_table([], STAGING_SCHEMA)
    agencies = make_table([("AG",)], "agency_id string")
    assert release_quarantined(quarantine, documents, agencies, accepted, CLOCK) == 1
    assert_same_rows(accepted.read(), [fixable_lead])
    assert_same_rows(
        quarantine.read(), [{**invalid_lead, "reasons": "no_uuid,no_date"}]
    )
