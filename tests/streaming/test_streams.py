"""Tests that streaming results match batch results for any input split and after crash recovery.

The edge-case dataset's rows are shuffled across three files, so each file has late-arriving rows.
"""

from pathlib import Path
from shutil import copy

import pytest
from pyspark.errors import StreamingQueryException

from stagelift.leads import DOCUMENTS, FEED, RUN_LOG, STAGING, STAGING_SCHEMA, TARGET
from stagelift.sources import VersionedTable
from stagelift.sources.dataset import Dataset
from stagelift.sources.streams import stream_parquet
from stagelift.sql_files import load_sql
from stagelift.streaming.batches import StreamOptions
from stagelift.streaming.documents import (
    dated_leads,
    document_summaries,
    keep_document_summaries,
    stream_lead_date_updates,
)
from stagelift.streaming.leads import (
    current_leads,
    keep_current_leads,
    land_messages_once,
    promote_stream,
)
from stagelift.streaming.monitors import (
    arrival_bursts,
    keep_arrival_bursts,
    keep_nul_figures,
    keep_run_progress,
    run_progress,
    classify_run_states,
)
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.rows import (
    CLOCK,
    DOCUMENT_SCHEMA,
    TODAY,
    to_arrow_table,
    staged,
    utc,
    write_parquet_files,
)


@pytest.fixture
def data(strained_spark, awkward_dir):
    return Dataset(strained_spark, awkward_dir)


@pytest.fixture
def options(tmp_path):
    return StreamOptions(str(tmp_path / "checkpoint"))


def stream_one_file_per_batch(data, table_name):
    return stream_parquet(data.spark, data.path(table_name), files_per_batch=1)


def crash_and_resume(start_query, after_writes=2):
    """Crash a stream right after a write, before Spark commits the batch, then restart it."""
    original_publish = VersionedTable.publish
    writes = []

    def publish_and_maybe_crash(table, *args, **kwargs):
        original_publish(table, *args, **kwargs)
        writes.append(table)
        if len(writes) == after_writes:
            raise ConnectionError("power cut")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionedTable, "publish", publish_and_maybe_crash)
        with pytest.raises(StreamingQueryException, match="power cut"):
            start_query().awaitTermination()
    start_query().awaitTermination()


@pytest.mark.parametrize(
    ("job", "table", "source", "expected"),
    [
        (keep_current_leads, current_leads, STAGING, "stream_current_leads"),
        (land_messages_once, VersionedTable, FEED, "stream_feed_once"),
        (
            keep_document_summaries,
            document_summaries,
            DOCUMENTS,
            "stream_latest_document_dates",
        ),
        (keep_nul_figures, VersionedTable, STAGING, "stream_nul_monitor"),
        (keep_arrival_bursts, arrival_bursts, STAGING, "stream_arrival_bursts"),
    ],
)
def test_sink_matches_batch_result_after_crash(
    data, options, tmp_path, job, table, source, expected
):
    path = str(tmp_path / "table")
    crash_and_resume(
        lambda: job(stream_one_file_per_batch(data, source), path, options)
    )
    assert_matches_sql(table(data.spark, path).read(), load_sql(expected), data.folder)


def test_run_states_match_batch_result_after_crash(data, options, tmp_path):
    path = str(tmp_path / "table")
    crash_and_resume(
        lambda: keep_run_progress(
            stream_one_file_per_batch(data, RUN_LOG), path, options
        )
    )
    states_df = classify_run_states(run_progress(data.spark, path).read(), CLOCK)
    assert_matches_sql(states_df, load_sql("stream_run_states"), data.folder)


def test_lead_date_updates_recover_from_crash_between_table_writes(
    data, options, tmp_path
):
    leads_df = stream_one_file_per_batch(data, STAGING).select(
        "uuid", "pdf_url", "meeting_date"
    )
    uploads_df = stream_one_file_per_batch(data, DOCUMENTS)
    paths = (f"{tmp_path}/leads", f"{tmp_path}/dates")
    crash_and_resume(
        lambda: stream_lead_date_updates(leads_df, uploads_df, *paths, options),
        after_writes=3,
    )
    result_df = dated_leads(data.spark, *paths, CLOCK).read()
    assert_matches_sql(result_df, load_sql("stream_late_document_dates"), data.folder)


def test_new_checkpoint_is_not_treated_as_replay(spark, tmp_path):
    schema = "message_id long, payload string"
    path = str(tmp_path / "table")
    for name, messages in {"old": [(1, "a")], "new": [(1, "a"), (2, "a")]}.items():
        stream_df = stream_parquet(
            spark,
            write_parquet_files(tmp_path / name, to_arrow_table(messages, schema)),
        )
        options = StreamOptions(f"{tmp_path}/{name}-checkpoint")
        land_messages_once(stream_df, path, options).awaitTermination()
    assert_same_rows(VersionedTable(spark, path).read(), [(1, "a"), (2, "a")])


def test_lead_is_written_immediately_and_updated_by_late_documents(
    spark, options, tmp_path
):
    original_date = utc("1990-01-01")
    document_date = utc("2024-05-01")
    lead = staged(pdf_url="a.pdf", meeting_date=original_date)
    leads_df = stream_parquet(
        spark,
        write_parquet_files(tmp_path / "in", to_arrow_table([lead], STAGING_SCHEMA)),
    )
    paths = f"{tmp_path}/leads", f"{tmp_path}/dates"
    steps = [
        (("other.pdf", document_date, None), (original_date, False)),
        (("a.pdf", document_date, None), (document_date, True)),
        (("a.pdf", utc("2050-01-01"), None), (TODAY, True)),
    ]
    for upload, expected in steps:
        folder = write_parquet_files(
            tmp_path / "uploads", to_arrow_table([upload], DOCUMENT_SCHEMA)
        )
        uploads_df = stream_parquet(spark, folder)
        stream_lead_date_updates(
            leads_df, uploads_df, *paths, options
        ).awaitTermination()
        result_df = dated_leads(spark, *paths, CLOCK).read()
        assert_same_rows(result_df.select("meeting_date", "matched"), [expected])


def test_streaming_promotion_processes_and_reports_each_new_file(
    spark, awkward_dir, tmp_path
):
    data = Dataset(spark, awkward_dir)
    landing_dir = tmp_path / "landing"
    reports = []
    landing_dir.mkdir()
    target = data.new_table(TARGET, data.table(TARGET).schema)
    query = promote_stream(
        stream_parquet(spark, str(landing_dir), STAGING_SCHEMA),
        data.table(DOCUMENTS),
        target,
        StreamOptions(str(tmp_path / "checkpoint"), interval="100 milliseconds"),
        on_batch=reports.append,
    )
    row_counts = []
    try:
        for source_file in sorted(Path(data.path(STAGING)).iterdir())[:2]:
            Path(copy(source_file, tmp_path)).rename(landing_dir / source_file.name)
            query.processAllAvailable()
            row_counts.append(spark.read.parquet(str(source_file)).count())
            assert target.count() == sum(row_counts)
    finally:
        query.stop()
    assert [
        batch.numInputRows for batch in query.recentProgress if batch.numInputRows
    ] == row_counts
    assert [report.rows_read for report in reports] == row_counts
    assert [report.rows_appended for report in reports] == row_counts
