import json

import pytest

from stagelift import VersionedTable
from stagelift.cli import COUNTS_DIFFER, FAILED, SUCCEEDED, main
from stagelift.leads import STAGING_SCHEMA, TARGET_SCHEMA
from stagelift.sources import ParquetFolder
from tests.plans.examples import DOCUMENTS, EXISTING_TARGET_ROWS, PROMOTED, STAGED
from tests.support.compare import assert_same_rows
from tests.support.rows import DOCUMENT_SCHEMA, to_arrow_table, utc, write_parquet_files

ALL_TABLE_ARGS = "--staging ./staging --documents ./documents --target ./target --as-of 2025-03-03T12"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that resolves ``./`` to a temporary folder with three small tables."""

    def run_command(command, *extra_args):
        exit_code = main(
            [*command.replace("./", f"{tmp_path}/").split(), *extra_args], spark
        )
        return exit_code, json.loads(capsys.readouterr().out.splitlines()[-1])

    write_parquet_files(tmp_path / "extracted", to_arrow_table(STAGED, STAGING_SCHEMA))
    write_parquet_files(
        tmp_path / "documents", to_arrow_table(DOCUMENTS, DOCUMENT_SCHEMA)
    )
    write_parquet_files(
        tmp_path / "held", to_arrow_table(EXISTING_TARGET_ROWS, TARGET_SCHEMA)
    )
    run_command("clone ./extracted ./staging")
    run_command("clone ./held ./target")
    return run_command


def test_promote_and_status(spark, run, tmp_path):
    assert run("status --staging ./staging")[1]["total_leads"] == 4
    exit_code, report = run(f"promote {ALL_TABLE_ARGS} --resumable --run-log ./log")
    assert (exit_code, report["added"], report["as_of"]) == (
        SUCCEEDED,
        4,
        "2025-03-03T12:00:00+00:00",
    )
    assert run("status --staging ./staging")[1]["total_leads"] == 0
    assert_same_rows(
        VersionedTable(spark, f"{tmp_path}/target").read(),
        EXISTING_TARGET_ROWS + PROMOTED,
    )
    assert VersionedTable(spark, f"{tmp_path}/log").count() == 7


def test_promote_stream_processes_each_file_once(spark, run, tmp_path):
    command = (
        "promote-stream --landing ./extracted --documents ./documents --target ./target"
    )
    for _ in range(2):
        assert (
            run(f"{command} --checkpoint ./progress --as-of 2025-03-03T12")[1]["rows"]
            == 5
        )
    assert_same_rows(
        VersionedTable(spark, f"{tmp_path}/target").read(),
        EXISTING_TARGET_ROWS + PROMOTED,
    )


def test_failures_and_count_mismatches_have_distinct_exit_codes(run, monkeypatch):
    assert run("status --staging ./absent")[0] == FAILED
    exit_code, report = run(
        "promote --staging ./staging --documents ./absent --target ./target"
    )
    assert exit_code == FAILED and "absent" in report["error"]
    monkeypatch.setattr(ParquetFolder, "count", lambda table: 1)
    exit_code, report = run(
        "promote --staging ./staging --documents ./documents --target ./held"
    )
    assert (exit_code, report["staging_left"]) == (COUNTS_DIFFER, 4)


def test_maintenance_commands(run):
    assert (
        run("backfill-dates --staging ./staging --documents ./documents")[1][
            "rows_after"
        ]
        == 4
    )
    assert run("strip-nul --staging ./staging")[1]["dirty_cells"] == 3
    assert run(f"append-missing {ALL_TABLE_ARGS}")[1]["appended"] == 4
    assert run("compact --target ./target")[1] == {"removed": 2}
    assert run("undo-append --staging ./staging --target ./target")[1] == {"removed": 1}
    assert len(run("unused-folders ./staging")[1]["unused_folders"]) == 1


def test_commands_that_modify_only_staging(run):
    relink_command = "relink --staging ./staging --documents ./documents"
    assert [run(relink_command)[1]["relinked"] for _ in range(2)] == [1, 0]
    assert run("deliver --source ./extracted --staging ./staging")[1]["rows"] == 8
    assert run("consolidate --table ./staging")[1]["rows"] == 8
    assert run("truncate --staging ./staging")[1]["rows"] == 0


def test_sql_and_named_queries(spark, run, tmp_path, awkward_dir):
    statement = "SELECT uuid FROM IDENTIFIER(:leads) WHERE pdf_url = :url"
    exit_code, _ = run(
        "sql --table leads=./staging --value url=a.pdf --output ./out", statement
    )
    assert exit_code == SUCCEEDED
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), [("1",), ("1",)])
    assert run("query count_staging", awkward_dir) == (
        SUCCEEDED,
        {"columns": ["total_leads"]},
    )


def test_named_query_uses_as_of_timestamp(spark, run, tmp_path, awkward_dir):
    run(
        "query stamp_run_clock --as-of 2030-01-01T09:00+09:00 --output ./out",
        awkward_dir,
    )
    as_of_df = spark.read.parquet(f"{tmp_path}/out").select("as_of").distinct()
    assert_same_rows(as_of_df, [(utc("2030-01-01"),)])
