"""Tests for reports on a small synthetic dataset with hand-calculated expected results."""

from datetime import timedelta

import pytest

from stagelift.events import RUN_LOG_COLUMNS
from stagelift.leads import STAGING_SCHEMA, TARGET_SCHEMA
from stagelift.reports import queries
from tests.support.compare import assert_same_rows, count_row_occurrences
from tests.support.rows import (
    DOCUMENT_SCHEMA,
    TODAY,
    to_arrow_table,
    make_target_row,
    staged,
    utc,
    write_parquet_files,
)

JAN, FEB, SOON, FAR = map(utc, ["2025-01-01", "2025-02-01", "2025-03-10", "2050-01-01"])
MICROS_PER_SECOND = 1_000_000

DOCUMENTS = [("a", JAN, JAN), ("a", SOON, FEB), ("a", JAN, FEB), ("unused", FEB, None)]
DOCUMENTS += [("far", JAN, JAN), ("far", FAR, JAN), ("blank", None, JAN)]

FIRST_LEAD = {"uuid": "1", "agency_id": "A", "pdf_url": "a", "modified_at": FEB}
OTHER_LEAD = {"uuid": "2", "agency_id": "B", "pdf_url": " a"}
DETAILS = {
    "sector": " Water",
    "project_value": "$1.5M",
    "associated_companies": "Acme; ACME ;Bo",
}
STAGED = [
    *[staged(**FIRST_LEAD)] * 2,
    staged(uuid="1\0", agency_id="A", pdf_url="far", meeting_date=JAN, modified_at=JAN),
    staged(**OTHER_LEAD, meeting_date=SOON),
    staged(pdf_url="blank", meeting_date=JAN),
]
LOADED = [make_target_row(**FIRST_LEAD, meeting_date=SOON)] + [
    make_target_row(
        **OTHER_LEAD, **DETAILS, meeting_date=JAN, modified_at=JAN, is_active=active
    )
    for active in (True, True, False)
]

# (run ID, step, level, row count, offset in seconds). Run 9 runs first and counts one extra row.
STEPS = [(9, 1, "INFO", 5, 0), (9, 4, "INFO", 10, 1), (9, 5, "INFO", None, 3)]
STEPS += [(9, 6, "INFO", 16, 4), (9, 7, "INFO", None, 5)]
STEPS += [(3, 4, "INFO", 20, 10), (3, 5, "INFO", None, 14), (3, 6, "ERROR", None, 15)]

EXPECTED = {
    "date_change_preview": [
        *[("1", "a", None, SOON, "filled")] * 2,
        ("1\0", "far", JAN, TODAY, "reset"),
        ("2", " a", SOON, SOON, "unmatched"),
        (None, "blank", JAN, None, "erased"),
    ],
    "masked_document_dates": [("far", FAR, JAN, 1, 1)],
    "unmatched_lead_reasons": [(" a", 1, "spaces", "a")],
    "documents_without_leads": [("unused", 1, None, FEB)],
    "document_date_history": [
        ("a", 1, JAN, JAN, FEB),
        ("a", 2, SOON, FEB, None),
        ("far", 1, FAR, JAN, None),
    ],
    "nul_cell_audit": [("staging_leads", "1", "uuid", 1, 2, False)],
    "nul_key_collisions": [("uuid", "1", 2, 3, 1)],
    "agency_quality_scorecard": [
        ("A", 3, 1, 1, 1 / 3, 3, 1, 0),
        ("B", 1, 0, 0, 0.0, 0, 0, 0),
        (None, 1, 0, 0, 0.0, 1, 0, 1),
    ],
    "staging_category_drift": [
        ("sector", None, 5, 1, 1.0, 0.25, 0.75),
        ("sector", " Water", 0, 3, 0.0, 0.75, 0.75),
        ("status_standardized", None, 5, 4, 1.0, 1.0, 0.0),
        ("agency_id", "A", 3, 1, 0.6, 0.25, 0.55),
        ("agency_id", "B", 1, 3, 0.2, 0.75, 0.55),
        ("agency_id", None, 1, 0, 0.2, 0.0, 0.55),
    ],
    "staging_backlog_by_day": [
        (None, 2, None, 6),
        (JAN.date(), 1, 61, 7),
        (FEB.date(), 2, 30, 9),
    ],
    "reconcile_content": [("A", 3, 1, 2, 0), ("B", 1, 0, 1, 0), (None, 1, 0, 1, 0)],
    "staged_field_changes": [
        ("2", name, value, None, True) for name, value in DETAILS.items()
    ],
    "target_duplicate_report": [("2", 3, 2, 2, JAN, JAN)],
    "upcoming_meetings": [("A", 1, SOON, 2, 1), ("B", 1, SOON, 1, 1)],
    "project_value_rollup": [
        *[("water", status, 2, 2, 3_000_000) for status in ("unknown", None)],
        *[("unknown", status, 1, 0, 0) for status in ("unknown", None)],
        (None, None, 3, 2, 3_000_000),
    ],
    "company_lead_counts": [("acme", 2, 1, JAN), ("bo", 2, 1, JAN)],
    "agency_hierarchy_rollup": [("A", 2, 4, 4), ("B", 1, 1, 3)],
    "reconcile_run_counts": [
        (9, 5, 10, 16, 6, "mismatch"),
        (3, None, 20, None, None, "unverifiable"),
    ],
    "run_sequence_audit": [
        ("t", 9, None, False, None, False),
        ("t", 3, 9, False, 4, True),
    ],
    "run_step_durations": [
        (1, 1, 0, 0, None, None, None),
        (4, 2, 0, 0, None, None, None),
        (
            5,
            2,
            0,
            2,
            2 * MICROS_PER_SECOND,
            4 * MICROS_PER_SECOND,
            4 * MICROS_PER_SECOND,
        ),
        (6, 2, 1, 1, MICROS_PER_SECOND, MICROS_PER_SECOND, MICROS_PER_SECOND),
        (7, 1, 0, 1, MICROS_PER_SECOND, MICROS_PER_SECOND, MICROS_PER_SECOND),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    events = [
        (
            event_id,
            run_id,
            "t",
            step,
            level,
            count,
            JAN + timedelta(seconds=offset),
            None,
        )
        for event_id, (run_id, step, level, count, offset) in enumerate(STEPS)
    ]
    tables = {
        "staging_leads": (STAGED, STAGING_SCHEMA),
        "target_leads": (LOADED, TARGET_SCHEMA),
        "raw_documents": (DOCUMENTS, DOCUMENT_SCHEMA),
        "agencies": (
            [("A", None), ("B", "A")],
            "agency_id string, parent_agency_id string",
        ),
        "run_log": (events + events[:2], RUN_LOG_COLUMNS),
    }
    folder = tmp_path_factory.mktemp("worked")
    for name, (rows, schema) in tables.items():
        write_parquet_files(folder / f"{name}.parquet", to_arrow_table(rows, schema))
    return str(folder)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(spark, folder, name):
    assert_same_rows(getattr(queries, name)(spark, folder), EXPECTED[name])


def test_column_profile(spark, folder):
    profile = count_row_occurrences(queries.column_profile(spark, folder))
    assert profile.total() == 44
    assert ("staging_leads", "uuid", 5, 1, 3, 0, 2, None, None) in profile
    assert ("staging_leads", "title", 5, 5, 0, 0, None, None, None) in profile
    assert ("target_leads", "modified_at", 4, 0, 2, None, None, JAN, FEB) in profile
