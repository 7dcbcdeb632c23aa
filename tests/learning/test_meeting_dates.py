from datetime import timedelta
from statistics import median_low

from stagelift.learning.meeting_dates import MeetingLagModel
from stagelift.learning.queries import learn_missing_meeting_dates
from tests.support.compare import assert_same_rows, collect_records, read_table_records
from tests.support.rows import CLOCK, frame

LEAD_COLUMNS = (
    "agency_id string, title string, created_at timestamp, meeting_date timestamp"
)
DAY = timedelta(days=1)


def test_predictions_use_agency_then_document_type_and_ignore_outliers(any_spark):
    lags = (
        [("A", "Agenda", 4)] * 30
        + [("B", "Agenda", 10)] * 20
        + [("A", "Minutes", -20)] * 20
    )
    lags += [("A", "Agenda", -20_000)]
    examples = [
        (agency, title, CLOCK, CLOCK + days * DAY) for agency, title, days in lags
    ]
    model = MeetingLagModel.learn(
        frame(any_spark, [*examples, ("A", "Agenda", None, CLOCK)], LEAD_COLUMNS)
    )

    expected = {("A", "Board AGENDA"): 4, ("B", "Agenda"): 10}
    expected |= {("C", "Minutes"): -20, (None, None): 4}
    leads = [(*lead, CLOCK, CLOCK + 99 * DAY) for lead in expected]
    leads.append(("A", "No time", None, CLOCK))
    actual = {
        (row["agency_id"], row["title"]): row["predicted_date"]
        and round((row["predicted_date"] - CLOCK) / DAY)
        for row in collect_records(model.predict(frame(any_spark, leads, LEAD_COLUMNS)))
    }
    assert actual == {**expected, ("A", "No time"): None}


def test_prediction_is_null_without_training_examples(spark):
    leads_df = frame(spark, [("A", "Agenda", CLOCK, None)], LEAD_COLUMNS)
    assert (
        MeetingLagModel.learn(leads_df).predict(leads_df).first().predicted_date is None
    )


def test_model_outperforms_global_median_baseline_on_staged_leads(spark, sample_dir):
    def filter_complete(rows):
        return [row for row in rows if row["created_at"] and row["meeting_date"]]

    training_rows = filter_complete(read_table_records(sample_dir, "target_leads"))
    median_lag = median_low(
        row["meeting_date"] - row["created_at"] for row in training_rows
    )
    held_out = filter_complete(
        collect_records(learn_missing_meeting_dates(spark, sample_dir))
    )
    model_error = median_low(
        abs(row["predicted_date"] - row["meeting_date"]) for row in held_out
    )
    baseline_error = median_low(
        abs(row["created_at"] + median_lag - row["meeting_date"]) for row in held_out
    )
    assert model_error <= 0.3 * baseline_error


def test_edge_case_leads_are_preserved_and_predicted_when_created_at_is_set(
    spark, awkward_dir
):
    rows = collect_records(learn_missing_meeting_dates(spark, awkward_dir))
    assert all(
        (row.pop("predicted_date") is None) == (row["created_at"] is None)
        for row in rows
    )
    staged_leads = read_table_records(awkward_dir, "staging_leads")
    assert_same_rows(
        rows, [{name: lead[name] for name in rows[0]} for lead in staged_leads]
    )


def test_learns_twenty_year_lag(spark):
    leads_df = frame(
        spark, [("A", "Agenda", CLOCK, CLOCK + 7_305 * DAY)] * 20, LEAD_COLUMNS
    )
    predictions_df = MeetingLagModel.learn(leads_df).predict(leads_df)
    assert predictions_df.where("predicted_date = meeting_date").count() == 20
