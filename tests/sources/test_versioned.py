from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stagelift.errors import ConcurrentModificationError
from stagelift.plans.maintenance import compact_table
from stagelift.sources.summaries import SummaryTable
from stagelift.sources.versioned import ProgressMarker, VersionedTable
from tests.support.compare import assert_same_rows
from tests.support.rows import frame


@pytest.fixture
def table(make_table):
    return make_table([(0,)], "id long")


def ids(table):
    return sorted(row.id for row in table.read().collect())


def test_rewrite_preserves_rows_appended_after_snapshot(spark, table):
    snapshot = table.snapshot()
    VersionedTable(spark, table.name).append(spark.range(1, 2))
    table.replace(snapshot, snapshot.rows.selectExpr("id + 10 AS id"))
    assert ids(table) == [1, 10]
    assert_same_rows(snapshot.rows, [(0,)])


def test_second_rewrite_from_same_snapshot_is_rejected(spark, table):
    snapshot = table.snapshot()
    VersionedTable(spark, table.name).replace(snapshot, spark.range(1, 2))
    with pytest.raises(ConcurrentModificationError):
        table.replace(snapshot, spark.range(2, 3))
    assert ids(table) == [1]


def test_progress_marker_prevents_duplicate_commits(spark, table):
    table.append(spark.range(1, 2), ProgressMarker("job", 1, previous=None))
    with pytest.raises(ConcurrentModificationError):
        table.append(spark.range(1, 2), ProgressMarker("job", 1, previous=None))
    assert (ids(table), table.note("job"), table.note("other job")) == ([0, 1], 1, None)


def test_concurrent_writers_all_commit(spark, table):
    def publish(writer_id):
        VersionedTable(spark, table.name).publish(
            note=ProgressMarker(str(writer_id), "was here")
        )

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(publish, range(21)))
    latest = VersionedTable(spark, table.name).version()
    assert (latest.number, list(latest.notes.values()).count("was here")) == (21, 21)


def test_unpublished_and_superseded_folders_are_skipped_and_listed_as_unused(
    spark, table
):
    assert table.unused_folders() == []
    batches = [spark.range(n, n + 1) for n in (1, 2, 3)]
    superseded, current, unpublished = map(table.write_folder, batches)
    table.publish(add=[superseded])
    table.publish(add=[current], retire=[superseded])
    assert ids(table) == [0, 2]
    assert table.unused_folders() == sorted(
        f"{table.name}/{f}" for f in (superseded, unpublished)
    )


def test_create_does_not_overwrite_existing_table(spark, table):
    with pytest.raises(FileExistsError):
        VersionedTable.create(spark, table.name, table.schema)
    assert ids(VersionedTable.open_or_create(spark, table.name, table.schema)) == [0]


def test_create_rejects_folder_with_unrelated_files(spark, table, tmp_path):
    (tmp_path / "part.parquet").touch()
    with pytest.raises(FileExistsError, match="other files"):
        VersionedTable.open_or_create(spark, str(tmp_path), table.schema)


def test_clone_supports_partitioned_source(spark, tmp_path):
    df = frame(spark, [(1, "x"), (2, "y")], "id long, part string")
    df.write.partitionBy("part").parquet(str(tmp_path / "source"))
    table = VersionedTable.clone(
        spark, str(tmp_path / "table"), str(tmp_path / "source")
    )
    table.append(df)
    assert_same_rows(table.read(), df.union(df))


def test_table_supports_non_default_file_system_scheme(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.tables.link./lake", tmp_path.as_uri())
    path = "viewfs://tables/lake/table"
    table = VersionedTable.create(session, path, session.range(1).schema)
    table.append(session.range(2))
    with pytest.raises(FileExistsError):
        VersionedTable.create(session, path, table.schema)
    assert ids(VersionedTable(session, path)) == [0, 1]


def test_superseded_partition_is_listed_as_unused(spark, tmp_path):
    table = VersionedTable.create(spark, str(tmp_path), spark.range(1).schema)
    old_folders, new_folders = (
        table.write_partitions(spark.range(n), "part", col("id")) for n in (2, 1)
    )
    for folders in (old_folders, new_folders):
        table.publish_partitions(table.version(), folders)
    assert table.unused_folders() == [f"{table.name}/{old_folders[0]}"]


def test_summary_append_writes_only_keys_in_batch(spark, make_table):
    def make_batch(num_keys):
        return spark.range(2 * num_keys).selectExpr(
            f"id % {num_keys} AS id", "1 AS total"
        )

    partials = make_table([], "id long, total long")
    totals = SummaryTable(
        partials, lambda df: df.groupBy("id").agg(F.sum("total").alias("total"))
    )
    totals.append(make_batch(100_000))
    initial_folders = partials.version().folders
    totals.append(make_batch(1_000))

    *old_folders, new_folder = partials.version().folders
    assert (old_folders, partials.read_folders([new_folder]).count()) == (
        initial_folders,
        1_000,
    )
    assert_same_rows(totals.read().groupBy("total").count(), [(4, 1_000), (2, 99_000)])
    compact_table(totals)
    assert_same_rows(
        partials.read().groupBy("total").count(), [(4, 1_000), (2, 99_000)]
    )
