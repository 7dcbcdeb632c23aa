from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from stagelift.leads import DOCUMENTS, STAGING, TARGET
from stagelift.reports import queries
from stagelift.reports.estimates import PERCENTS, days_ahead_quantiles, frequent_values
from tests.support.brute_force import read_all_sanitized_leads, read_sanitized_records
from tests.support.compare import collect_records, read_table_records


def test_distinct_counts_are_within_five_percent(dataset):
    leads_by_month = defaultdict(list, all=[])
    for lead in read_all_sanitized_leads(dataset.folder):
        leads_by_month["all"].append(lead)
        leads_by_month[
            f"{lead['created_at']:%Y-%m}" if lead["created_at"] else "unknown"
        ].append(lead)
    estimates = collect_records(queries.approx_distinct_keys(*dataset))
    assert sorted(row["month"] for row in estimates) == sorted(leads_by_month)
    for row in estimates:
        leads = leads_by_month[row["month"]]
        assert row["lead_rows"] == len(leads)
        for estimate_column, column in (
            ("distinct_uuids", "uuid"),
            ("distinct_urls", "pdf_url"),
        ):
            exact_count = len({lead[column] for lead in leads if lead[column]})
            assert row[estimate_column] == pytest.approx(exact_count, rel=0.05, abs=2)


def assert_ranks_are_close(quantiles_df, documents):
    seconds_by_month = defaultdict(list)
    for row in documents:
        if row["pdf_date"] and row["uploaded_at"]:
            seconds_ahead = (row["pdf_date"] - row["uploaded_at"]) // timedelta(
                seconds=1
            )
            seconds_by_month[f"{row['uploaded_at']:%Y-%m}"].append(seconds_ahead)
    rows = quantiles_df.collect()
    assert sorted(row[:2] for row in rows) == [
        (m, p) for m in sorted(seconds_by_month) for p in PERCENTS
    ]
    for month, percent, count, estimate in rows:
        values = seconds_by_month[month]
        assert count == len(values) and estimate in values
        assert (
            100 * sum(value < estimate for value in values) <= (percent + 0.5) * count
        )
        assert (
            100 * sum(value <= estimate for value in values) >= (percent - 0.5) * count
        )


def test_quantile_ranks_are_within_half_a_percentage_point(dataset):
    quantiles_df = queries.approx_days_ahead_quantiles(*dataset)
    assert_ranks_are_close(quantiles_df, read_table_records(dataset.folder, DOCUMENTS))


def test_quantile_ranks_stay_within_tolerance_when_many_sketches_are_merged(spark):
    documents_df = spark.range(60_000, numPartitions=24).selectExpr(
        "timestamp_millis(id * id - 90000) AS pdf_date",
        "timestamp_seconds(0) AS uploaded_at",
    )
    assert_ranks_are_close(
        days_ahead_quantiles(documents_df), collect_records(documents_df)
    )


def test_all_hot_keys_are_reported_with_counts_within_tolerance(dataset):
    table_by_column = {
        "uploaded_gcs_path": DOCUMENTS,
        "pdf_url": STAGING,
        "agency_id": STAGING,
    }
    hot_keys = queries.approx_hot_keys(*dataset).collect()
    for column, table in table_by_column.items():
        counts = Counter(
            row[column] for row in read_table_records(dataset.folder, table)
        )
        del counts[None]
        total = counts.total()
        rows = [row for row in hot_keys if row.column_name == column]
        assert {key for key in counts if counts[key] >= total / 100} <= {
            row.value for row in rows
        }
        for row in rows:
            assert row.total_rows == total and counts[row.value] >= total / 200
            assert abs(row.estimated_rows - counts[row.value]) <= total / 200


def test_value_at_frequency_threshold_is_found_in_high_cardinality_column(spark):
    value_expr = "CASE WHEN id % 100 = 0 THEN 'hot' WHEN id % 211 = 1 THEN 'warm' ELSE string(id) END"
    df = spark.range(400_000, numPartitions=8).selectExpr(f"{value_expr} AS value")
    (hot_key,) = frequent_values(df, ["value"]).collect()
    assert (hot_key.value, hot_key.estimated_rows) == (
        "hot",
        pytest.approx(4_000, abs=400),
    )


def test_already_loaded_check_has_no_false_negatives_and_few_false_positives(dataset):
    staged_counts = Counter(
        row["uuid"]
        for row in read_sanitized_records(dataset.folder, STAGING)
        if row["uuid"]
    )
    new_uuids = staged_counts.keys() - {
        row["uuid"] for row in read_sanitized_records(dataset.folder, TARGET)
    }
    rows = queries.approx_already_loaded(*dataset).collect()
    assert sorted(row[:2] for row in rows) == sorted(staged_counts.items())
    reported_new_uuids = {row.uuid for row in rows if row.maybe_loaded is False}
    assert reported_new_uuids <= new_uuids
    assert len(new_uuids - reported_new_uuids) <= len(new_uuids) / 100 + 5
