"""Credential detection and redaction tests. All keys, passwords and hosts are dummy values."""

import random

from stagelift.llm.credentials import redact_credentials, with_credentials
from stagelift.llm.queries import scan_credentials
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents
from tests.support.compare import get_physical_plan

ACCESS_ID = "AKIA" + "EXAMPLE0" * 2
SECRET_KEY = "MadeUp0Key/" * 3 + "ForTest"
HEX = "0123456789abcdef" * 2

LINKED_CREDENTIAL_CASES = {
    f"{ACCESS_ID} and {SECRET_KEY}": [("access", ACCESS_ID), ("base64", SECRET_KEY)],
    f"alone: {SECRET_KEY}": [],
    f"{ACCESS_ID}\n\n{SECRET_KEY}": [("access", ACCESS_ID)],
    f"{ACCESS_ID}{' ' * 200}{SECRET_KEY}": [
        ("access", ACCESS_ID),
        ("base64", SECRET_KEY),
    ],
    f"{SECRET_KEY}{' ' * 201}{ACCESS_ID}": [("access", ACCESS_ID)],
    "😀 user=ann pwd=x!y": [("user", "ann"), ("passphrase", "x!y")],
    "[one]\nuser=ann\n[two]\npwd=x!y": [],
    "user=ann host=db.example": [],
    "pwd=x!y pin=1234": [],
    "server: db.example:5432\npassword: hunter2": [
        ("host", "db.example:5432"),
        ("assign", "hunter2"),
    ],
    "see pg://ann:x!y@db.example/app": [
        ("url_user", "ann"),
        ("url_password", "x!y"),
        ("url_host", "db.example"),
    ],
    "see https://www.example.org/page": [],
    f'token = "{HEX}"': [("assign", HEX), ("hex", HEX)],
}


def test_weak_candidates_require_complementary_credential_in_scope(spark):
    findings_per_doc = collect_by_doc_id(
        with_credentials(documents(spark, list(LINKED_CREDENTIAL_CASES))), "findings"
    )
    actual = {
        text: [
            (finding["kind"], text[finding["start"] : finding["end"]])
            for finding in findings
        ]
        for text, findings in zip(LINKED_CREDENTIAL_CASES, findings_per_doc)
    }
    assert actual == LINKED_CREDENTIAL_CASES


def test_strong_findings_match_reference_implementation(any_spark):
    fragments = [
        "token",
        "API_Key",
        "secret",
        "toKen",
        "user",
        "=",
        ":",
        " ",
        '"',
        "\n",
        "é😀",
        "abc",
    ]
    fragments += [ACCESS_ID, ACCESS_ID[:19], HEX[:23], HEX[:12], "pwd=", "passwd = '"]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=25)) for _ in range(400)
    ] + EDGE_CASE_TEXTS
    texts += [
        "secret=token = abcdefgh",
        f"é user=a token={HEX} " * 5_000,
        "a" * 1_000_000,
    ]

    for text, findings in zip(
        texts,
        collect_by_doc_id(with_credentials(documents(any_spark, texts)), "findings"),
    ):
        spans = [
            (finding["kind"], finding["start"], finding["end"]) for finding in findings
        ]
        strong_spans = [
            span for span in spans if span[0] in ("assign", "access", "hex")
        ]
        assert strong_spans == plain.find_strong_credentials(text)
        assert len(set(spans)) == len(spans)


def test_scan_reports_and_hashes_assignment_spans_starting_at_key_name(spark, tmp_path):
    texts = [f'😀 Token = "{HEX}"', f"{HEX}api_key:abcdef", "user=ann token=abcdef"]
    texts += ["token=abc", None]
    strong_spans = [
        "assign:2:43,hex:11:43",
        "hex:0:33,assign:32:46",
        "assign:9:21",
        "",
        "",
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    scanned_df = scan_credentials(spark, str(tmp_path))
    assert collect_by_doc_id(scanned_df, "base_sha256") == list(
        map(plain.sha256, strong_spans)
    )
    assert collect_by_doc_id(scanned_df, "spans") == [
        *strong_spans[:2],
        "user:5:8,assign:9:21",
        "",
        "",
    ]


def test_redaction_merges_overlapping_spans_and_removes_all_credentials(spark):
    texts = [f"😀 token=x{HEX}.y, user=ann!", ACCESS_ID, "nothing: here", None]
    redacted_df = redact_credentials(documents(spark, texts), "[X]")
    assert collect_by_doc_id(redacted_df, "text") == [
        "😀 token=[X], user=[X]",
        "[X]",
        "nothing: here",
        None,
    ]
    assert collect_by_doc_id(with_credentials(redacted_df), "findings") == [[]] * 4


def test_redaction_plan_has_no_python_udfs(spark):
    plan = get_physical_plan(redact_credentials(documents(spark, [ACCESS_ID])))
    assert "Python" not in plan and "Arrow" not in plan
