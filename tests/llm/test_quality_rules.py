import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stagelift.llm.quality_rules import (
    Rule,
    fit_vote_model,
    classify_by_votes,
    with_statistics,
)
from stagelift.llm.text_statistics import text_statistics
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
)


@settings(max_examples=200)
@given(st.lists(st.text("aab  \n\r#é", max_size=40), max_size=5))
def test_statistics_match_reference_implementation(texts):
    texts = [*texts, *filter(None, EDGE_CASE_TEXTS), *texts]
    actual = text_statistics(pa.array(texts))
    for row_index, text in enumerate(texts):
        expected = plain.compute_text_statistics(text)
        assert {name: actual[name][row_index] for name in expected} == expected


def test_estimates_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    is_good = rng.random(20_000) < 0.7
    accuracies = {"a": 0.97, "b": 0.9, "c": 0.85, "d": 0.75, "noisy": 0.55}
    votes = {
        name: is_good == (rng.random(len(is_good)) < accuracy)
        for name, accuracy in accuracies.items()
    }
    votes_df = spark.createDataFrame(pa.table({"good": is_good, **votes}))

    model = fit_vote_model(
        votes_df, [Rule(name, f"NOT {name}", name) for name in accuracies]
    )

    assert model.accuracies == pytest.approx(accuracies, abs=0.015)
    assert model.good_share == pytest.approx(0.7, abs=0.015)
    unanimous_vote_accuracy = np.mean(np.all(list(votes.values()), axis=0) == is_good)
    model_accuracy = classify_by_votes(votes_df, model).where(
        "accepted = good"
    ).count() / len(is_good)
    assert model_accuracy > 0.96 > 0.6 > unanimous_vote_accuracy


def test_rejects_low_quality_text_and_accepts_prose_with_one_rule_violation(spark):
    clean_texts = [generate_prose(seed) for seed in range(120)]
    repeated_line_texts = [
        f"{generate_prose(seed, 200)}\nOh.\nAh.\nOh.\nOh." for seed in range(6)
    ]
    low_quality_texts = [
        corrupted_text
        for text in clean_texts[:6]
        for corrupted_text in (
            text.replace(" ", " | "),
            text.upper().replace(" ", "!! "),
            " ".join(word for word in text.split()[:8] for _ in range(12)),
        )
    ]
    stats_df = with_statistics(
        documents(spark, clean_texts + repeated_line_texts + low_quality_texts)
    )
    classified_df = classify_by_votes(stats_df, fit_vote_model(stats_df))

    assert collect_by_doc_id(classified_df, "accepted") == [True] * 126 + [False] * 18
    assert collect_by_doc_id(classified_df, "objections")[120] == ["repeated_lines"]


def test_accepts_all_documents_in_clean_corpus(spark):
    stats_df = with_statistics(
        documents(spark, [generate_prose(n, 5 + 3 * n) for n in range(60)])
    )
    assert all(
        collect_by_doc_id(
            classify_by_votes(stats_df, fit_vote_model(stats_df)), "accepted"
        )
    )
