import pytest

from stagelift import open_table, table_status
from stagelift.plans.queries import staging_status
from stagelift.plans.repairs import BackfillReport, backfill_table, repair_nul
from tests.plans.examples import REPAIRED
from tests.support.compare import assert_same_rows, collect_records, read_table_records
from tests.support.rows import CLOCK


def test_backfill_and_nul_repair_persist_and_report_results(staging, documents):
    assert backfill_table(staging, documents, CLOCK) == BackfillReport(
        4, 4, matched_and_dated=3
    )
    report = repair_nul(staging)
    assert (report.dirty_cells, report.cleaned, report.dirty_cells_after) == (
        3,
        True,
        0,
    )
    assert_same_rows(staging.read(), REPAIRED)


def test_clean_table_is_not_rewritten(staging):
    repair_nul(staging)
    version = staging.version()
    report = repair_nul(staging)
    assert (report.dirty_cells, report.cleaned, report.dirty_cells_after) == (
        0,
        False,
        None,
    )
    assert staging.version() == version


def test_status_reports_current_row_count(spark, staging):
    table = open_table(spark, staging.name)
    before = table_status(table, CLOCK)
    staging.truncate()
    after = table_status(table, CLOCK)
    assert (before.total_leads, after.total_leads) == (4, 0)
    assert (after.status, after.connected, after.error) == ("ready", True, None)
    assert after.last_check == CLOCK


@pytest.mark.parametrize("name", ["absent_table", "{folder}/absent", "{folder}"])
def test_status_reports_missing_or_corrupt_table_without_raising(spark, tmp_path, name):
    (tmp_path / "part.parquet").write_text("made-up bytes that are not Parquet")
    status = table_status(open_table(spark, name.format(folder=tmp_path)))
    assert (status.status, status.connected, status.total_leads) == (
        "error",
        False,
        None,
    )
    assert status.error
    assert [path.name for path in tmp_path.iterdir()] == ["part.parquet"]


def test_status_query_returns_one_row_per_table(dataset):
    rows = {
        row.pop("table_name"): row for row in collect_records(staging_status(*dataset))
    }
    staged_count = len(read_table_records(dataset.folder, "staging_leads"))
    assert tuple(rows["staging_leads"].values()) == (
        "ready",
        True,
        staged_count,
        None,
        CLOCK,
    )
    assert "absent_leads" in rows["absent_leads"].pop("error")
    assert tuple(rows["absent_leads"].values()) == ("error", False, None, CLOCK)
