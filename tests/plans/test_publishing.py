import pytest

from stagelift.errors import CountMismatchError, UnsupportedRewriteError
from stagelift.leads import TARGET_SCHEMA
from stagelift.plans.publishing import export_active_csv, publish_by_month
from stagelift.sources import VersionedTable
from stagelift.sources.csv_files import write_csv
from tests.plans.examples import MAY, OLD
from tests.support.compare import assert_same_rows
from tests.support.rows import frame, make_target_row

LEADS = [
    make_target_row(uuid="old", meeting_date=OLD),
    make_target_row(uuid="none"),
    make_target_row(meeting_date=MAY),
]


@pytest.fixture
def published(spark, tmp_path):
    return VersionedTable.create(spark, str(tmp_path), TARGET_SCHEMA)


def test_republishing_month_overwrites_only_its_partition(spark, published):
    publish_by_month(frame(spark, LEADS, TARGET_SCHEMA), published)
    revised = [make_target_row(uuid="revised", meeting_date=MAY)] * 2
    manifest_df = publish_by_month(frame(spark, revised, TARGET_SCHEMA), published)

    assert_same_rows(manifest_df, [("2024-05", 2, 2, MAY, MAY)])
    assert_same_rows(published.read(), LEADS[:2] + revised)
    (undated_folder,) = published.version().partition_folders({"month=undated"})
    assert_same_rows(
        spark.read.parquet(f"{published.name}/{undated_folder}"), [LEADS[1]]
    )


def test_incomplete_write_is_not_published(spark, published, monkeypatch):
    original_write = published.write_partitions
    monkeypatch.setattr(
        published, "write_partitions", lambda *args: original_write(*args)[1:]
    )
    with pytest.raises(CountMismatchError):
        publish_by_month(frame(spark, LEADS, TARGET_SCHEMA), published)
    assert published.count() == 0


def test_table_not_partitioned_by_month_is_rejected(spark, make_table):
    with pytest.raises(UnsupportedRewriteError):
        publish_by_month(
            frame(spark, LEADS, TARGET_SCHEMA), make_table(LEADS, TARGET_SCHEMA)
        )


def test_exported_files_have_headers_and_no_nul(spark, tmp_path):
    # The corrupted text is synthetic test data.
    leads = [
        make_target_row(more_info="a\0b"),
        make_target_row(is_active=False),
        make_target_row(is_active=None),
    ]
    exported_df = export_active_csv(
        frame(spark, leads, TARGET_SCHEMA), str(tmp_path / "export")
    )
    assert_same_rows(exported_df, [make_target_row(more_info="ab")])
    contents = [path.read_bytes() for path in (tmp_path / "export").glob("*.csv")]
    assert contents
    assert all(
        text.startswith(b"resolution_number,") and b"\0" not in text
        for text in contents
    )


def test_export_raises_if_single_cell_changes(spark, tmp_path, monkeypatch):
    def write_nulls_as_empty_strings(df, folder):
        write_csv(df.fillna({"title": ""}), folder)

    monkeypatch.setattr(
        "stagelift.plans.publishing.write_csv", write_nulls_as_empty_strings
    )
    with pytest.raises(CountMismatchError):
        export_active_csv(
            frame(spark, LEADS[:1], TARGET_SCHEMA), str(tmp_path / "export")
        )
