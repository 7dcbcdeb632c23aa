from types import SimpleNamespace

import pytest

from stagelift.errors import StageliftError
from stagelift.sources.scratch import CHECKPOINT_DIR, materialize, shared_folder


def make_fake_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        shared_folder(make_fake_session("yarn", {CHECKPOINT_DIR: "hdfs:///shared"}))
        == "hdfs:///shared"
    )


def test_only_local_session_falls_back_to_local_folder():
    assert shared_folder(make_fake_session("local[2]", {}))
    with pytest.raises(StageliftError, match=CHECKPOINT_DIR):
        shared_folder(make_fake_session("yarn", {}))


def test_materialized_rows_are_read_from_shared_folder(spark):
    materialized_df = materialize(spark.range(5), "numbers")
    assert materialized_df.count() == 5
    assert all(shared_folder(spark) in path for path in materialized_df.inputFiles())
