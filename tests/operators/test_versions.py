from stagelift.operators.versions import (
    deduplicate_versions,
    deactivate_superseded,
    get_latest_versions,
    build_state_history,
    upsert,
)
from tests.support.compare import assert_same_rows
from tests.support.rows import frame

VERSION_COLUMNS = "text string, at int, key string"
FLAGGED_VERSION_COLUMNS = f"{VERSION_COLUMNS}, active boolean"


def test_selects_latest_version_and_breaks_ties_by_highest_code_point(spark):
    rows = [
        ("z", None, "a"),
        ("z", 1, "a"),
        (None, 2, "a"),
        ("\uffff", 2, "a"),
        ("😀", 2, "a"),
    ]
    rows += [("only", None, "b"), ("keyless", 9, ""), ("keyless", 9, None)]
    actual = get_latest_versions(frame(spark, rows, VERSION_COLUMNS), "key", "at")
    assert_same_rows(actual, [("😀", 2, "a"), ("only", None, "b")])


def test_deduplication_keeps_distinct_rows_with_null_or_empty_keys(spark):
    keyless_rows = [("x", 1, None), ("y", 2, None), ("x", 1, ""), (None, None, None)]
    df = frame(
        spark,
        [*keyless_rows, *keyless_rows, ("old", 1, "a"), ("new", 2, "a")],
        VERSION_COLUMNS,
    )
    assert_same_rows(
        deduplicate_versions(df, "key", "at"), [*keyless_rows, ("new", 2, "a")]
    )


def test_upsert_updates_older_rows_inserts_new_keys_and_ignores_stale_versions(
    any_spark,
):
    unchanged_rows = [
        ("tie", 5, "a", True),
        ("newer", 9, "b", True),
        ("keyless", 1, None, True),
    ]
    existing_rows = [("old", 1, "a", False)] * 4 + [
        ("undated", None, "a", None),
        *unchanged_rows,
    ]
    changes = [(None, 5, "a"), ("older", 4, "a"), ("stale", 1, "b"), ("new", None, "c")]
    changes = frame(any_spark, [*changes, ("keyless", 9, None)], VERSION_COLUMNS)
    updated_rows = [(None, 5, "a", False)] * 4 + [(None, 5, "a", None)]
    expected = [*updated_rows, ("new", None, "c", True), *unchanged_rows]
    for target_rows in (existing_rows, expected):
        merged_df = upsert(
            frame(any_spark, target_rows, FLAGGED_VERSION_COLUMNS),
            changes,
            "key",
            "at",
            {"active": True},
        )
        assert_same_rows(merged_df, expected)


def test_only_strictly_older_rows_are_deactivated(any_spark):
    superseded_rows = [
        ("x", 1, "a", True),
        ("x", None, "a", None),
        ("x", None, "c", True),
    ]
    unchanged_rows = [
        ("x", 2, "a", True),
        ("y", 2, "a", None),
        ("x", None, "b", True),
        ("x", 1, "c", False),
    ]
    unchanged_rows += [
        ("x", 1, "", True),
        ("x", 2, "", True),
        ("x", 1, None, True),
        ("x", 2, None, True),
    ]
    actual = deactivate_superseded(
        frame(any_spark, superseded_rows + unchanged_rows, FLAGGED_VERSION_COLUMNS),
        "key",
        "at",
        "active",
    )
    assert_same_rows(
        actual, [(*row[:3], False) for row in superseded_rows] + unchanged_rows
    )


def test_history_records_only_state_changes_including_reversions(any_spark):
    states = [
        (None, 1),
        (None, 2),
        ("open", 3),
        ("idle", 3),
        ("open", 4),
        (None, 5),
        ("x", None),
    ]
    df = frame(any_spark, [(*state, "a") for state in states], VERSION_COLUMNS)
    expected = [("a", 1, None, 1, 3), ("a", 2, "open", 3, 5), ("a", 3, None, 5, None)]
    assert_same_rows(build_state_history(df, "key", "at", ["text"]), expected)
