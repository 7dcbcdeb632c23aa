"""Tests for read, append and rewrite behavior across all table types."""

import uuid

import pytest
from pyspark.sql import DataFrameWriter

from stagelift.errors import (
    SchemaMismatchError,
    StageliftError,
    ConcurrentModificationError,
    UnsupportedRewriteError,
)
from stagelift.sources import CatalogTable, ParquetFolder, VersionedTable, open_table
from stagelift.sources.files import Location
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    to_arrow_table,
    inject_failure,
    frame,
    write_parquet_files,
)

COLUMNS = "first string, second string"
ROWS = [("a", "b"), ("a", "b"), (None, None)]


@pytest.fixture
def folder(spark, tmp_path):
    write_parquet_files(tmp_path / "it's plain", to_arrow_table(ROWS, COLUMNS))
    return tmp_path / "it's plain"


@pytest.fixture
def name():
    return f"table_{uuid.uuid4().hex}"


@pytest.fixture(params=["versioned", "managed", "partitioned", "external"])
def table(request, spark, folder, name):
    if request.param == "versioned":
        name = VersionedTable.clone(spark, str(folder.parent / name), str(folder)).name
    elif request.param == "managed":
        spark.read.parquet(str(folder)).write.format("orc").saveAsTable(name)
    elif request.param == "partitioned":
        spark.read.parquet(str(folder)).write.partitionBy("second").saveAsTable(name)
    else:
        spark.catalog.createTable(name, path=str(folder), source="parquet")
    return open_table(spark, name)


def test_append_matches_columns_by_name(spark, table):
    table.append(frame(spark, [("2", "1")], "second string, first string"))
    with pytest.raises(SchemaMismatchError, match="second"):
        table.append(frame(spark, [("1",)], "first string"))
    assert_same_rows(open_table(spark, table.name).read(), [*ROWS, ("1", "2")])


def test_table_can_be_rewritten_repeatedly_from_own_snapshot(table):
    for _ in range(2):
        snapshot = table.snapshot()
        table.replace(
            snapshot, snapshot.rows.selectExpr("first || '!' AS first", "second")
        )
    assert_same_rows(table.read(), [("a!!", "b"), ("a!!", "b"), (None, None)])


def test_failed_rewrite_preserves_existing_rows(table):
    snapshot = table.snapshot()
    with pytest.raises(Exception, match="broken"):
        table.replace(snapshot, inject_failure(snapshot.rows))
    assert_same_rows(table.read(), ROWS)


def test_interrupted_overwrite_reports_path_of_full_copy(
    spark, folder, name, monkeypatch
):
    def truncate_and_fail(*args, **kwargs):
        spark.sql(f"TRUNCATE TABLE {name}")
        raise OSError("The storage went away")

    spark.read.parquet(str(folder)).write.saveAsTable(name)
    table = CatalogTable(spark, name)
    snapshot = table.snapshot()
    monkeypatch.setattr(DataFrameWriter, "insertInto", truncate_and_fail)
    monkeypatch.setattr(
        "stagelift.sources.catalog.shared_folder", lambda _: str(folder.parent)
    )
    with pytest.raises(StageliftError, match="Its rows are in") as exc_info:
        table.replace(snapshot, snapshot.rows)
    assert_same_rows(spark.read.parquet(str(exc_info.value).split(" are in ")[1]), ROWS)


@pytest.mark.parametrize("table", ["partitioned", "external"], indirect=True)
def test_parquet_rewrite_moves_files_instead_of_inserting_rows(
    spark, table, monkeypatch
):
    rows = [*ROWS, ("c", "007"), ("d", "x=1/2 %")]
    insert_counts = []
    original_insert = DataFrameWriter.insertInto

    def count_and_insert(writer, *args, **kwargs):
        insert_counts.append(writer._df.count())
        original_insert(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "insertInto", count_and_insert)
    table.replace(table.snapshot(), frame(spark, rows, COLUMNS))
    assert_same_rows(spark.table(table.name), rows)
    assert sum(insert_counts) == 0


@pytest.mark.parametrize("partitions", [[], ["second"]])
def test_rewrite_falls_back_to_insert_for_unmovable_files(
    spark, name, partitions, monkeypatch
):
    move_allowed = iter([True])
    original_move = Location.move_to
    monkeypatch.setattr(
        Location,
        "move_to",
        lambda *args: next(move_allowed, False) and original_move(*args),
    )
    frame(spark, [("old", "gone")], COLUMNS).write.partitionBy(partitions).saveAsTable(
        name
    )
    table = CatalogTable(spark, name)
    table.replace(table.snapshot(), frame(spark, ROWS, COLUMNS))
    assert_same_rows(spark.table(name), ROWS)


@pytest.mark.parametrize("partitions", [[], ["second"]])
def test_interrupted_move_reports_path_of_remaining_rows(
    spark, name, partitions, tmp_path, monkeypatch
):
    move_allowed = iter([True])
    original_move = Location.move_to

    def move_once_then_fail(*args):
        if not next(move_allowed, False):
            raise OSError("The storage went away")
        return original_move(*args)

    frame(spark, [("old", "gone")], COLUMNS).write.partitionBy(partitions).saveAsTable(
        name
    )
    table = CatalogTable(spark, name)
    monkeypatch.setattr(Location, "move_to", move_once_then_fail)
    monkeypatch.setattr(
        "stagelift.sources.catalog.shared_folder", lambda _: str(tmp_path)
    )
    with pytest.raises(StageliftError, match="The rows not yet in") as exc_info:
        table.replace(table.snapshot(), frame(spark, ROWS, COLUMNS))
    table.append(
        spark.read.schema(COLUMNS).parquet(str(exc_info.value).split(" are in ")[1])
    )
    assert_same_rows(table.read(), ROWS)


@pytest.mark.parametrize(
    "layout, mark",
    [
        ("OPTIONS (compression 'gzip')", ".gz."),
        ("CLUSTERED BY (first) INTO 2 BUCKETS", "_0000"),
    ],
)
def test_rewrite_preserves_write_options_and_bucketing(spark, name, layout, mark):
    spark.sql(f"CREATE TABLE {name} ({COLUMNS}) USING parquet {layout}")
    table = CatalogTable(spark, name)
    table.replace(table.snapshot(), frame(spark, ROWS, COLUMNS))
    assert_same_rows(table.read(), ROWS)
    assert all(mark in file.rpartition("/")[2] for file in table.read().inputFiles())


def test_rewrite_enforces_varchar_length(spark, name, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "stagelift.sources.catalog.shared_folder", lambda _: str(tmp_path)
    )
    spark.sql(f"CREATE TABLE {name} (first varchar(2), second string) USING parquet")
    table = CatalogTable(spark, name)
    with pytest.raises(StageliftError, match="Its rows are in"):
        table.replace(table.snapshot(), frame(spark, [("long", "b")], COLUMNS))


def test_truncated_table_keeps_schema_and_accepts_appends(spark, table):
    schema = table.schema
    table.truncate()
    assert (table.count(), table.read().count(), table.read().schema) == (0, 0, schema)
    table.append(frame(spark, [("c", "d")], COLUMNS))
    assert_same_rows(table.read(), [("c", "d")])


def test_external_table_is_truncated_in_place_and_reads_new_files(spark, folder, name):
    spark.catalog.createTable(name, path=str(folder), source="parquet")
    CatalogTable(spark, name).truncate()
    assert spark.read.parquet(str(folder)).collect() == []
    write_parquet_files(folder, to_arrow_table([("late", None)], COLUMNS))
    assert_same_rows(CatalogTable(spark, name).read(), [("late", None)])


def test_truncated_managed_table_can_be_dropped_and_recreated(spark, name):
    for _ in range(2):
        frame(spark, ROWS, COLUMNS).write.saveAsTable(name)
        assert CatalogTable(spark, name).count() == len(ROWS)
        CatalogTable(spark, name).truncate()
        spark.sql(f"DROP TABLE {name}")


def test_truncating_clone_preserves_source_and_detects_new_source_files(spark, folder):
    first_clone, second_clone = (
        VersionedTable.clone(spark, f"{folder} {n}", str(folder)) for n in range(2)
    )
    first_clone.truncate()
    assert_same_rows(spark.read.parquet(str(folder)), ROWS)
    snapshot = second_clone.snapshot()
    write_parquet_files(folder, to_arrow_table([("late", None)], COLUMNS))
    with pytest.raises(ConcurrentModificationError):
        second_clone.truncate(snapshot)
    assert second_clone.count() == len(ROWS) + 1


def test_parquet_folder_accepts_appends_but_rejects_rewrites(spark, folder):
    table = open_table(spark, str(folder))
    assert isinstance(table, ParquetFolder)
    table.append(frame(spark, [("2", "1")], "second string, first string"))
    with pytest.raises(UnsupportedRewriteError):
        table.truncate()
    assert_same_rows(table.read(), [*ROWS, ("1", "2")])


def test_catalog_table_detects_and_preserves_externally_added_files(
    spark, folder, name
):
    spark.catalog.createTable(name, path=str(folder), source="parquet")
    table = CatalogTable(spark, f"spark_catalog.default.{name}")
    snapshot = table.snapshot()
    write_parquet_files(folder, to_arrow_table([("late", None)], COLUMNS))
    with pytest.raises(ConcurrentModificationError):
        table.truncate(snapshot)
    assert table.count() == len(ROWS) + 1


def test_partitioned_external_table_accepts_appends_but_rejects_rewrites(
    spark, name, tmp_path
):
    frame(spark, ROWS, COLUMNS).write.partitionBy("first").saveAsTable(
        name, path=str(tmp_path)
    )
    table = CatalogTable(spark, name)
    table.append(frame(spark, [("1", "2")], COLUMNS))
    with pytest.raises(UnsupportedRewriteError):
        table.truncate()
    assert_same_rows(table.read().select("first", "second"), [*ROWS, ("1", "2")])
