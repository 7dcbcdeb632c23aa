from collections import Counter

import pytest

from stagelift.learning.labels import DecisionList
from stagelift.learning.queries import learn_missing_sector, learn_standard_status
from tests.support.brute_force import read_sanitized_records, normalized
from tests.support.compare import assert_same_rows
from tests.support.rows import frame

EXAMPLE_COLUMNS = "text string, label string"


def predict(spark, examples, texts):
    model = DecisionList.learn(
        frame(spark, examples, EXAMPLE_COLUMNS), ["text"], "label"
    )
    return model.predict(
        frame(spark, [(text, "own label") for text in texts], EXAMPLE_COLUMNS)
    )


def test_phrase_rules_classify_unseen_texts_despite_label_noise(any_spark):
    examples = (
        [("Approved", "yes")] * 9
        + [("Not approved", "no")] * 6
        + [("Tabled", "later")] * 12
    )
    examples += [("Approved", "no"), ("Approved", None)]
    expected = {
        " APPROVED ": "yes",
        "approved (5-2)": "yes",
        "Motion not approved today": "no",
        **dict.fromkeys(["never seen", "", None], "later"),
    }
    actual = predict(any_spark, examples, [*expected] * 4)
    assert_same_rows(
        actual, [(text, "own label", label) for text, label in expected.items()] * 4
    )


def test_prediction_does_not_truncate_long_text(spark):
    examples = [("Approved", "yes")] * 9 + [("Tabled", "later")] * 12
    long_text = " ".join(f"word{i}" for i in range(40_000)) + " approved"
    assert predict(spark, examples, [long_text]).first().predicted == "yes"


def test_predicts_null_without_labeled_examples(spark):
    assert_same_rows(
        predict(spark, [("text", None)], ["text"]), [("text", "own label", None)]
    )


@pytest.mark.parametrize(
    ("query", "label_of"),
    [
        (learn_standard_status, lambda lead: lead["status_standardized"]),
        (learn_missing_sector, lambda lead: normalized(lead["sector"])),
    ],
)
def test_staged_lead_predictions_outperform_majority_class_baseline(
    spark, sample_dir, query, label_of
):
    training_label_counts = Counter(
        filter(None, map(label_of, read_sanitized_records(sample_dir, "target_leads")))
    )
    ((majority_label, _),) = training_label_counts.most_common(1)
    rows = query(spark, sample_dir).collect()
    staged = read_sanitized_records(sample_dir, "staging_leads")
    assert Counter(row.uuid for row in rows) == Counter(lead["uuid"] for lead in staged)
    assert all(row.predicted in training_label_counts for row in rows)
    held_out = [(label, predicted) for _, _, label, predicted in rows if label]
    error_count = sum(label != predicted for label, predicted in held_out)
    assert error_count <= 0.25 * sum(label != majority_label for label, _ in held_out)
