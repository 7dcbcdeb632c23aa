"""Promotion inputs and hand-computed results. All data, including corrupted text, is synthetic."""

from tests.support.rows import HORIZON, MICROSECOND, TODAY, make_target_row, staged, utc

OLD = utc("1990-01-01")
MAY = utc("2024-05-01 09:30")

DOCUMENTS = [("a.pdf", MAY, MAY), ("far.pdf", HORIZON + MICROSECOND, MAY)]

STAGED = [
    staged(uuid="1", pdf_url="a.pdf", title="x\0y", modified_at=OLD),
    staged(uuid="1", pdf_url="a.pdf", title="x\0y", modified_at=OLD),
    staged(uuid="2", pdf_url="a.pdf\0", meeting_date=OLD),
    staged(pdf_url="far.pdf"),
]

# Lead 2 keeps its date because the NUL is stripped from its URL only after the date backfill.
REPAIRED = [
    staged(uuid="1", pdf_url="a.pdf", title="xy", modified_at=OLD, meeting_date=MAY),
    staged(uuid="1", pdf_url="a.pdf", title="xy", modified_at=OLD, meeting_date=MAY),
    staged(uuid="2", pdf_url="a.pdf", meeting_date=OLD),
    staged(pdf_url="far.pdf", meeting_date=TODAY),
]

PROMOTED = [make_target_row(**lead) for lead in REPAIRED]

EXISTING_TARGET_ROWS = [
    make_target_row(
        uuid="1", title="stays\0dirty", is_active=False, more_info="earlier load"
    )
]

CONCURRENT_ROWS = [make_target_row(uuid="outside")]
