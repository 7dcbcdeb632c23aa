"""Verify that jobs writing backfilled leads use a bucketed join to avoid shuffling lead rows."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from stagelift.errors import StageliftError
from stagelift.operators.buckets import MAX_BUCKETS_CONF
from stagelift.operators.skew import HOT_KEY_ROWS
from stagelift.plans.promotion import promote
from stagelift.plans.repairs import backfill_table, repair_nul
from stagelift.session import use_parquet_compression
from stagelift.sources import VersionedTable
from tests.plans.examples import EXISTING_TARGET_ROWS, PROMOTED, REPAIRED
from tests.support.compare import assert_same_rows, get_physical_plan
from tests.support.rows import CLOCK


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def tables(session, staging, documents, target):
    return [
        VersionedTable(session, table.name) for table in (staging, documents, target)
    ]


@pytest.fixture
def writes(monkeypatch):
    """Record the physical plan and input files of each table write."""
    recorded_writes = []
    original_write = VersionedTable.write_folder

    def record_and_write(table, df):
        recorded_writes.append((get_physical_plan(df), df.inputFiles()))
        return original_write(table, df)

    monkeypatch.setattr(VersionedTable, "write_folder", record_and_write)
    return recorded_writes


def assert_bucketed_join_cleaned_up(plan, input_files):
    plan_above_scan, leads_scan, *_ = plan.split("FileScan")
    assert "Join" in plan_above_scan and "other_notes" in leads_scan
    assert "Exchange" not in plan_above_scan
    bucket_files = [
        Path(urlparse(file).path) for file in input_files if "/buckets-" in file
    ]
    assert bucket_files and not any(map(Path.exists, bucket_files))


@pytest.mark.parametrize("hot_key_rows", [1, 50_000])
def test_promotion_does_not_shuffle_leads(session, tables, writes, hot_key_rows):
    session.conf.set(HOT_KEY_ROWS, hot_key_rows)
    promote(*tables, CLOCK)
    assert_bucketed_join_cleaned_up(*writes[0])
    assert ("_slot" in writes[0][0]) == (hot_key_rows == 1)
    assert_same_rows(tables[2].read(), EXISTING_TARGET_ROWS + PROMOTED)


def test_backfill_does_not_shuffle_leads(session, tables, writes):
    staging, documents, _ = tables
    assert backfill_table(staging, documents, CLOCK).matched_and_dated == 3
    assert_bucketed_join_cleaned_up(*writes[0])
    assert session.catalog.listTables(pattern="buckets*") == []
    repair_nul(staging)
    assert_same_rows(staging.read(), REPAIRED)


@pytest.mark.parametrize("lacking", ["buckets", "shared folder"])
def test_falls_back_to_shuffle_without_bucketing(
    session, tables, writes, lacking, monkeypatch
):
    def raise_no_shared_folder(spark):
        raise StageliftError("No folder is shared")

    if lacking == "buckets":
        session.conf.set(MAX_BUCKETS_CONF, "0")
    else:
        monkeypatch.setattr(
            "stagelift.sources.scratch.shared_folder", raise_no_shared_folder
        )
    promote(*tables, CLOCK)
    assert "Exchange" in writes[0][0].split("FileScan")[0]
    assert_same_rows(tables[2].read(), EXISTING_TARGET_ROWS + PROMOTED)


def test_parquet_compression_respects_explicit_session_codec(session):
    codec_key = "spark.sql.parquet.compression.codec"
    with use_parquet_compression(session):
        assert session.conf.get(codec_key) == "zstd"
    assert session.conf.get(codec_key) == "snappy"
    session.conf.set(codec_key, "gzip")
    with use_parquet_compression(session):
        assert session.conf.get(codec_key) == "gzip"
