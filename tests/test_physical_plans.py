"""Tests that physical plans for large tables avoid unnecessary scans and shuffles."""

import re

import pytest

from stagelift.leads import DOCUMENTS, LEAD_RULES, STAGING, TARGET, TARGET_SCHEMA
from stagelift.operators.versions import get_latest_versions, upsert
from stagelift.queries import named_queries
from stagelift.sources.dataset import Dataset
from tests.support.compare import get_physical_plan
from tests.support.rows import CLOCK


@pytest.fixture(scope="module")
def data(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return Dataset(session, sample_dir)


def get_query_plan(data, query_name):
    return get_physical_plan(named_queries()[query_name](data.spark, data.folder))


def test_promotion_shuffles_each_input_once_and_preaggregates_documents(data):
    repaired_df = LEAD_RULES.repair(data.read(STAGING), data.read(DOCUMENTS), CLOCK)
    plan = get_physical_plan(LEAD_RULES.widen(repaired_df, TARGET_SCHEMA))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (2, 2)
    assert "partial_max(pdf_date" in plan
    assert not re.search("uploaded_at|Python|Broadcast", plan)


def test_nul_profile_uses_single_scan_of_text_columns(data):
    plan = get_query_plan(data, "nul_profile")
    assert plan.count("FileScan") == 1
    assert "meeting_date" not in plan


def test_scans_use_predicate_pushdown_and_column_pruning(data):
    plan = get_query_plan(data, "dated_leads")
    assert "PushedFilters: [IsNotNull(meeting_date)]" in plan
    assert "ReadSchema: struct<meeting_date:timestamp,uuid:string>" in plan
    assert "ReadSchema: struct<>" in get_query_plan(data, "count_staging")
    assert "GreaterThanOrEqual(meeting_date" in get_query_plan(
        data, "sql_over_named_tables"
    )


def test_salting_preserves_column_pruning(strained_spark, awkward_dir):
    plan = get_query_plan(Dataset(strained_spark, awkward_dir), "date_change_preview")
    assert "SPARK_PARTITION_ID" in plan
    assert (
        "ReadSchema: struct<meeting_date:timestamp,pdf_url:string,uuid:string>" in plan
    )


def test_skewed_groups_are_reduced_before_shuffle(data):
    assert "partial_max" in get_physical_plan(
        get_latest_versions(data.read(STAGING), "uuid", "modified_at")
    )
    assert re.search(
        "WindowGroupLimit .* Partial", get_query_plan(data, "upcoming_meetings")
    )


def test_upsert_shuffles_only_matching_target_rows(data):
    session = data.spark.newSession()
    staging_df, target_df = (
        Dataset(session, data.folder).read(name) for name in (STAGING, TARGET)
    )
    # Set the threshold so that the staging keys can be broadcast but the full rows cannot.
    size_bytes = staging_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", str(size_bytes // 4))
    plan_lines = get_physical_plan(
        upsert(target_df, staging_df, "uuid", "modified_at", {})
    ).splitlines()
    plan_nodes = [
        line for line in plan_lines if not re.search(r"- (Filter|Project) ", line)
    ]
    scan_indices = [i for i, line in enumerate(plan_nodes) if TARGET in line]
    assert scan_indices and all(
        "BroadcastHashJoin" in plan_nodes[i - 1] for i in scan_indices
    )


def test_hot_key_sketches_use_two_level_aggregation(data):
    plan = get_query_plan(data, "approx_hot_keys")
    assert (
        "partial_approx_top_k_accumulate" in plan
        and "partial_approx_top_k_combine" in plan
    )
    assert "SinglePartition" not in plan


def test_as_of_date_lookup_uses_one_shuffle_and_no_join(data):
    plan = get_query_plan(data, "meeting_dates_as_of_creation")
    assert plan.count("Exchange") == 1
    assert "Join" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "recover_agency_ids",
        "unmatched_lead_reasons",
        "timeline_date_ranges",
        "learn_missing_sector",
    ],
)
def test_text_matching_avoids_cross_joins_broadcasts_and_python_udfs(data, name):
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|Python", get_query_plan(data, name)
    )
