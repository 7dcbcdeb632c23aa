import logging
from datetime import date

import pytest
from pyspark.sql.types import StructType

from stagelift import (
    CatalogTable,
    DateRule,
    LoadRules,
    ParquetFolder,
    Promotion,
    promote,
)
from stagelift.errors import SchemaMismatchError, UnsupportedRewriteError
from stagelift.events import RUN_LOG_COLUMNS, Step, create_run_log_listener
from stagelift.leads import LEAD_RULES, STAGING_SCHEMA, TARGET_SCHEMA
from stagelift.reports.runs import reconcile_runs
from tests.plans.examples import (
    EXISTING_TARGET_ROWS,
    MAY,
    CONCURRENT_ROWS,
    PROMOTED,
    REPAIRED,
    STAGED,
)
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    CLOCK,
    to_arrow_table,
    inject_failure,
    frame,
    make_target_row,
    staged,
    write_parquet_files,
)


class FailingRules(LoadRules):
    def widen(self, df, target):
        return inject_failure(super().widen(df, target))


class NonCleaningRules(LoadRules):
    def clean(self, df):
        return df


def test_promotion_repairs_appends_and_drains_then_rerun_is_noop(
    staging, documents, target
):
    first = promote(staging, documents, target, CLOCK)
    assert (first.verdict, first.staging_left) == ("matched", 0)
    assert (
        first.counts.staged,
        first.counts.target_before,
        first.counts.target_after,
    ) == (4, 1, 5)
    assert {name: n for name, n in first.nuls.profile.items() if n} == {
        "title": 2,
        "pdf_url": 1,
    }
    assert first.nuls.profile_after == dict.fromkeys(first.nuls.profile, 0)

    second = promote(staging, documents, target)
    assert (second.verdict, second.counts.added) == ("matched", 0)
    assert (second.nuls.cleaned, second.nuls.dirty_cells_after) == (False, None)
    assert_same_rows(target.read(), EXISTING_TARGET_ROWS + PROMOTED)
    assert staging.read().schema == STAGING_SCHEMA


def test_clean_rows_are_appended_without_cleaning(make_table, documents, target):
    report = promote(
        make_table([staged(uuid="9")], STAGING_SCHEMA), documents, target, CLOCK
    )
    assert report.verdict == "matched"
    assert (report.nuls.cleaned, report.nuls.profile_after) == (False, None)
    assert_same_rows(target.read(), [*EXISTING_TARGET_ROWS, make_target_row(uuid="9")])


def test_count_mismatch_keeps_repaired_rows_and_rerun_appends_them_again(
    spark, staging, documents, target
):
    promotion = Promotion(staging, documents, target)
    load = promotion.load(CLOCK)
    target.append(frame(spark, CONCURRENT_ROWS, TARGET_SCHEMA))
    report = promotion.settle(load)
    assert (report.verdict, report.counts.added, report.staging_left) == (
        "mismatch",
        5,
        4,
    )
    assert_same_rows(staging.read(), REPAIRED)

    assert promotion.run(CLOCK).verdict == "matched"
    rerun_rows = [
        {**lead, "meeting_date": MAY} if lead["uuid"] == "2" else lead
        for lead in PROMOTED
    ]
    assert_same_rows(
        target.read(), EXISTING_TARGET_ROWS + PROMOTED + CONCURRENT_ROWS + rerun_rows
    )
    assert staging.count() == 0


def test_failed_append_raises_emits_error_and_leaves_tables_unchanged(
    staging, documents, target
):
    events = []
    rules = FailingRules(**vars(LEAD_RULES))
    with pytest.raises(Exception, match="broken"):
        Promotion(staging, documents, target, rules, [events.append]).run(CLOCK)
    assert (events[-1].step, events[-1].level) == (Step.APPEND, "ERROR")
    assert "broken" in events[-1].error_text
    assert_same_rows(staging.read(), STAGED)
    assert_same_rows(target.read(), EXISTING_TARGET_ROWS)


def test_remaining_nuls_log_warning_without_failing_run(
    staging, documents, target, caplog
):
    report = Promotion(
        staging, documents, target, NonCleaningRules(**vars(LEAD_RULES))
    ).run(CLOCK)
    assert (report.verdict, report.nuls.dirty_cells_after) == ("matched", 3)
    assert "3 cells still hold U+0000" in caplog.text


def test_invalid_staging_table_is_rejected_before_writing(
    spark, make_table, documents, target, tmp_path
):
    with pytest.raises(SchemaMismatchError, match="created_at"):
        promote(make_table([("1",)], "uuid string"), documents, target)
    parquet_staging = ParquetFolder(
        spark, write_parquet_files(tmp_path, to_arrow_table(STAGED, STAGING_SCHEMA))
    )
    with pytest.raises(UnsupportedRewriteError):
        promote(parquet_staging, documents, target)
    assert_same_rows(target.read(), EXISTING_TARGET_ROWS)


def test_failing_listener_does_not_block_logging_or_run_log(
    make_table, staging, documents, target, caplog
):
    def failing_listener(event):
        raise ConnectionError("nobody is listening")

    caplog.set_level(logging.INFO, "stagelift")
    run_log = make_table([], StructType.fromDDL(RUN_LOG_COLUMNS))
    listeners = [failing_listener, create_run_log_listener(run_log)]
    report = Promotion(staging, documents, target, listeners=listeners).run(CLOCK)

    expected_counts = [(1, 4), (2, None), (3, 3), (4, 1), (5, None), (6, 5), (7, None)]
    assert_same_rows(run_log.read().select("step", "row_count"), expected_counts)
    assert_same_rows(
        reconcile_runs(run_log.read()), [(report.run_id, 4, 1, 5, 4, "matched")]
    )
    assert all(
        word in caplog.text
        for word in ("promotes", *Step.__members__, "ended, matched")
    )


def test_all_three_tables_can_be_catalog_tables(spark, staging, documents, target):
    tables = {
        "named_staging": staging,
        "named_documents": documents,
        "named_target": target,
    }
    for name, table in tables.items():
        partition_columns = ["is_active"] if table is target else []
        table.read().write.saveAsTable(name, partitionBy=partition_columns)
    report = promote(*(CatalogTable(spark, name) for name in tables), CLOCK)
    assert (report.verdict, report.nuls.dirty_cells_after) == ("matched", 0)
    assert_same_rows(
        spark.table("named_target").to(TARGET_SCHEMA), EXISTING_TARGET_ROWS + PROMOTED
    )
    assert spark.table("named_staging").isEmpty()


def test_catalog_staging_is_not_drained_after_concurrent_append(
    spark, documents, target, tmp_path
):
    folder = write_parquet_files(
        tmp_path / "staging", to_arrow_table(STAGED, STAGING_SCHEMA)
    )
    spark.catalog.createTable("busy_staging", path=folder, source="parquet")
    promotion = Promotion(CatalogTable(spark, "busy_staging"), documents, target)
    load = promotion.load(CLOCK)
    write_parquet_files(
        tmp_path / "staging", to_arrow_table([staged(uuid="late")], STAGING_SCHEMA)
    )
    report = promotion.settle(load)
    assert (report.verdict, report.staging_left) == ("staging_changed", 5)
    assert promotion.run(CLOCK).staging_left == 0


def test_promotion_supports_custom_schema(make_table):
    orders = make_table([(1, None, "a\0")], "id long, due date, note string")
    shipments = make_table([(1, date(2025, 3, 4))], "order_id long, sent date")
    archive = make_table([], "origin string, note string, due date, id long")
    date_rule = DateRule("id", "due", "order_id", "sent", days_ahead=1)
    rules = LoadRules(date_rule, ["note"], ["id", "due", "note"], {"origin": "shop"})
    Promotion(orders, shipments, archive, rules).run(CLOCK)
    assert_same_rows(archive.read(), [("shop", "a", date(2025, 3, 4), 1)])
