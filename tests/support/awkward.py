"""Generate a small edge-case dataset. All values, including corrupted text, are synthetic.

Columns are sampled from short lists, so nulls, ties, duplicates and collisions are common. The data
is skewed: one hot key and one group of exact duplicates each make up about a third of a table.
"""

import json
import random
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

from stagelift.events import RUN_LOG_COLUMNS
from stagelift.leads import STAGING_SCHEMA, TARGET_SCHEMA, TEXT_COLUMNS
from tests.support.rows import (
    CLOCK,
    DOCUMENT_SCHEMA,
    HORIZON,
    MICROSECOND,
    TODAY,
    to_arrow_table,
    make_target_row,
    staged,
    utc,
    write_parquet_files,
)

TEXTS = [
    None,
    "",
    " ",
    "\0",
    "\0 \0",
    "a",
    "A",
    "a\0",
    " a ",
    "\ta",
    "É",
    "é😀\0\x01",
    "￿",
]
TEXTS += ["😀", "\\x00", 'say "hi", \\', "two\r\nlines\r", "null", "#", "unknown"]

TIMES = [
    None,
    utc("1969-12-31 23:59:59.999999"),
    utc("1970-01-01 00:00:00"),
    utc("2024-06-30 23:59:59.999999"),
    utc("2024-07-01 00:00:00"),
    # These two map to the same local time in New York at the end of DST.
    utc("2024-11-03 05:30:00"),
    utc("2024-11-03 06:30:00"),
    utc("2025-02-01 00:00:00"),
    utc("2025-02-03 12:00:00"),
    TODAY,
    CLOCK - timedelta(hours=1) - MICROSECOND,
    CLOCK - timedelta(hours=1),
    CLOCK - timedelta(minutes=30),
    CLOCK,
    CLOCK + timedelta(minutes=30) + MICROSECOND,
    CLOCK + timedelta(days=6),
    HORIZON,
    HORIZON + MICROSECOND,
    utc("2125-03-21 00:00:00"),
]

LONG_NAME = (
    "Joint Powers Authority of the Upper, Middle and Lower Valley Flood Districts"
)

# The hierarchy has two cycles, one with a descendant and one a self-loop, and a missing parent.
AGENCIES = [
    ("AG-0", "City of Alder", "city", None),
    ("AG-1", "City of Elder", "city", "AG-0"),
    ("AG-2", "city of alder ", "city", "AG-1"),
    ("AG-3", "Évre County", "county", "AG-4"),
    ("AG-4", "Ab", None, "AG-5"),
    ("AG-5", LONG_NAME, "district", "AG-3"),
    ("AG-6", "", "district", "AG-5"),
    ("AG-7", "Port 😀", "district", "AG-7"),
    ("AG-8", "Fir\0 Commission", "commission", "AG-404"),
]


def write_edge_case_dataset(folder: Path, rows: int, seed: int = 7) -> str:
    """Write all tables with roughly ``rows`` rows each. If ``rows`` is 0, all tables are empty."""
    choice = random.Random(seed).choice
    leads = _add_duplicates([_generate_lead(choice) for _ in range(rows)], choice)
    existing_rows = [
        make_target_row(**_generate_lead(choice), **_generate_target_fields(choice))
        for _ in range(rows)
    ]
    overlapping_rows = [make_target_row(**lead) for lead in leads[::3] + leads[::9]]
    tables = {
        "staging_leads": (leads + [staged()] * bool(rows), STAGING_SCHEMA),
        "target_leads": (
            _add_duplicates(existing_rows, choice) + overlapping_rows,
            TARGET_SCHEMA,
        ),
        "raw_documents": (
            _add_duplicates(
                [(_path(choice), choice(TIMES), choice(TIMES)) for _ in range(rows)],
                choice,
            ),
            DOCUMENT_SCHEMA,
        ),
        "agencies": (
            AGENCIES[:rows],
            "agency_id string, agency_name string, agency_kind string, parent_agency_id string",
        ),
        "lead_feed": (
            _add_duplicates(
                [
                    (n, choice(TIMES[1:]), _generate_payload(choice))
                    for n in range(rows)
                ],
                choice,
            ),
            "message_id bigint, sent_at timestamp, payload string",
        ),
        "run_log": (
            _add_duplicates(
                [_make_event_row(n, choice) for n in range(2 * rows)], choice
            ),
            RUN_LOG_COLUMNS,
        ),
        "orders": (
            [
                (n, n, "O", 1.5, _pick_naive_timestamp(choice), choice(TEXTS))
                for n in range(rows // 4)
            ],
            "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
            "o_orderdate timestamp_ntz, o_orderpriority string",
        ),
        "lineitem": (
            [
                (_pick_skewed_index(choice, rows // 2), _pick_naive_timestamp(choice))
                for _ in range(rows)
            ],
            "l_orderkey bigint, l_shipdate timestamp_ntz",
        ),
    }
    for name, (records, schema) in tables.items():
        random.Random(seed).shuffle(records)
        write_parquet_files(
            folder / f"{name}.parquet",
            to_arrow_table(records, schema),
            files=3 if rows else 1,
        )
    return str(folder)


def _add_duplicates(rows: list, choice: Callable) -> list:
    return rows + [choice(rows) for _ in rows[::10]] + rows[:1] * (len(rows) // 2)


def _pick_skewed_index(choice: Callable, size: int) -> int:
    return choice([0, choice(range(size)), choice(range(size))])


def _maybe_corrupt(choice: Callable, text: str) -> str | None:
    corrupted = [
        None,
        "",
        "\0",
        text + "\0",
        "\0" + text,
        f" {text}",
        text.swapcase(),
        text.title(),
    ]
    return choice([text, text, choice(corrupted)])


def _path(choice: Callable) -> str | None:
    return _maybe_corrupt(choice, f"docs/é{_pick_skewed_index(choice, 80)}.pdf")


def _generate_lead(choice: Callable) -> dict:
    amounts = [
        "$1,250,000",
        " $45K\0",
        "1.25 Million",
        "0.5m",
        "1.234",
        "$1K - $2K",
        "7\n",
        "$",
    ]
    amounts += ["k", "999999999999.99m", "1000000000000", ",,1,", "１２", None]
    names = [name for _, name, _, _ in AGENCIES]
    names += [
        "City of Older",
        "Cty of Aldr",
        "évre county",
        "a",
        "xyz",
        "Port 😁😁",
        "Nowhere",
    ]
    names += [
        LONG_NAME[2:],
        LONG_NAME.replace("Up", "Upp") + "s",
        LONG_NAME.replace("o", "0"),
    ]
    companies = [None, ";", "Acme Paving", "acme paving; ACME PAVING ;; Éa"]
    companies += ["Acme Pavlng\0, Inc.;éa"]
    return {
        **staged(**{name: choice(TEXTS) for name in TEXT_COLUMNS}),
        "resolution_number": choice(
            ["N/A", _maybe_corrupt(choice, f"R-{choice(range(150))}")]
        ),
        "project": _maybe_corrupt(choice, f"r-{choice(range(300))}"),
        "project_value": choice(amounts),
        "timeline": choice(
            [None, "", "Q3 2025", "18\0 months", "By May 1999", "999 years", "soon"]
        ),
        "associated_companies": choice(companies),
        "agency_id": _maybe_corrupt(choice, f"AG-{_pick_skewed_index(choice, 12)}"),
        "agency_name": _maybe_corrupt(choice, choice(names)),
        "meeting_date": choice(TIMES),
        "pdf_url": _path(choice),
        "created_at": choice(TIMES),
        "modified_at": choice([None, CLOCK, choice(TIMES), choice(TIMES)]),
        "uuid": _maybe_corrupt(choice, f"u{_pick_skewed_index(choice, 90)}"),
    }


def _generate_target_fields(choice: Callable) -> dict:
    return {
        "transcript_url": choice([None, "t\0"]),
        "more_info": choice(TEXTS),
        "is_active": choice([True, True, False, None]),
    }


def _generate_payload(choice: Callable) -> str | None:
    timestamps = ["2025-01-06T09:07:34.659833Z", "2024-02-29T00:00:00Z", None] * 4 + [
        "",
        "today",
        7,
    ]
    fields = {
        **_generate_lead(choice),
        "project_value": choice([1250, "$45K", True]),
        "extra": {"uuid": "x"},
    }
    fields |= {
        name: choice(timestamps)
        for name in ("meeting_date", "created_at", "modified_at")
    }
    payload = json.dumps(fields, ensure_ascii=choice([True, False]))
    return choice(
        [
            payload,
            payload,
            payload,
            f" {payload}\n",
            choice([None, "", "[]", payload[:-9], payload * 2]),
        ]
    )


def _make_event_row(event_id: int, choice: Callable) -> tuple:
    run_id = _pick_skewed_index(choice, choice([15, 150]))
    target = choice([f"leads_{run_id % 2}"] * 9 + ["other"])
    level = choice(["INFO"] * 12 + ["ERROR", "info"])
    step = choice([*range(1, 8), *range(0, 10)])
    return (
        event_id,
        run_id,
        target,
        step,
        level,
        choice([None, 0, 0, 0, 5]),
        choice(TIMES[1:13]),
        None,
    )


def _pick_naive_timestamp(choice: Callable) -> datetime | None:
    horizon = datetime(2000, 1, 29, 12)
    return choice([None, datetime(1999, 4, 4, 2, 30), horizon, horizon + MICROSECOND])
