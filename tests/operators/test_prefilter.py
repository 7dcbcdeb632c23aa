import pytest

from stagelift.leads import LEAD_RULES
from stagelift.operators.prefilter import MAX_BROADCAST_KEYS, split_by_keys
from stagelift.sources.dataset import Dataset
from tests.support.compare import assert_same_rows, get_physical_plan
from tests.support.rows import CLOCK, frame


@pytest.fixture(scope="module")
def session(spark):
    """Return a session that broadcasts the edge-case dataset's staging keys, but no full table."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "3k")
    return session


def test_splits_large_table_by_small_key_set_including_null(session):
    df = session.range(1_000).selectExpr("nullif(id, 0) AS key")
    candidates_df, unmatched_df = split_by_keys(
        df, frame(session, [(7,), (7,), (None,)], "key long"), ["key"]
    )
    assert_same_rows(candidates_df, [(7,), (None,)])
    assert unmatched_df.count() == 998


def test_skips_prefilter_for_large_key_set_or_mismatched_key_type(session):
    df = session.range(1_000).toDF("key")
    for keys_df in (
        session.range(500, 5_000).toDF("key"),
        frame(session, [(7,)], "key int"),
    ):
        assert [
            split_df.count() for split_df in split_by_keys(df, keys_df, ["key"])
        ] == [1_000, 0]


def test_does_not_broadcast_keys_with_underestimated_size(session):
    underestimated_df = session.range(1).selectExpr(
        f"explode(sequence(0L, {MAX_BROADCAST_KEYS})) key"
    )
    candidates_df, _ = split_by_keys(
        session.range(1_000).toDF("key"), underestimated_df, ["key"]
    )
    assert "Broadcast" not in get_physical_plan(candidates_df)


def test_prefilters_documents_before_aggregation(session, awkward_dir):
    dataset = Dataset(session, awkward_dir)
    plan = get_physical_plan(
        LEAD_RULES.repair(
            dataset.read("staging_leads"), dataset.read("raw_documents"), CLOCK
        )
    )
    assert "LeftSemi, BuildRight" in plan.partition("partial_max")[2]
