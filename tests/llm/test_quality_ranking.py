import numpy as np
import pytest

from stagelift.llm.quality_ranking import (
    threshold_at_quantile,
    fit_ranker,
    estimate_drop_fraction,
    preferences_from_labels,
    with_strength,
)
from tests.llm.corpus import collect_by_doc_id, documents, make_labels, generate_prose


def make_strengths_df(spark, strengths):
    return spark.createDataFrame(
        enumerate(map(float, strengths)), "doc_id long, strength double"
    )


def test_ranker_learns_quality_order_from_adjacent_preference_pairs(spark):
    # Synthetic noise: document n has 15 * (n % 4) corrupted words.
    docs_df = documents(
        spark,
        [generate_prose(n).replace(" ", "### ", 15 * (n % 4)) for n in range(120)],
    )
    pairs = [(n, n + 1) for n in range(80) if n % 4 < 3] + [(None, 1), (500, 2)]
    ranker = fit_ranker(
        docs_df, spark.createDataFrame(pairs, "winner long, loser long")
    )

    held_out_strengths = np.reshape(
        collect_by_doc_id(with_strength(docs_df, ranker), "strength")[80:], (-1, 4)
    )
    assert (
        held_out_strengths.min(axis=0)[:-1] > held_out_strengths.max(axis=0)[1:]
    ).all()


def test_preference_pairs_cover_sampled_labels_without_full_cross_product(spark):
    labels_df = make_labels(
        spark, "quality", [(n, int(n >= 30)) for n in range(200)] + [(7, None)]
    )
    pairs = preferences_from_labels(labels_df, per_label=100, opponents=3).collect()
    assert all(winner >= 30 > loser for winner, loser in pairs)
    assert len(set(pairs)) == 300
    assert len({loser for _, loser in pairs}) == 30


@pytest.mark.parametrize(
    "share, kept", [(0, 10), (0.2, 8), (0.3, 8), (0.4, 8), (0.5, 5), (0.9, 1), (1, 0)]
)
def test_thresholds_at_quantile_without_splitting_ties(spark, share, kept):
    rows = threshold_at_quantile(
        make_strengths_df(spark, [-4, 0, 1, 1, 1, 2, 3, 4, 5, 9]), share, 0.7
    ).collect()
    assert sorted(row.doc_id for row in rows if row.kept) == list(range(10 - kept, 10))
    assert all(row.kept == (row.score >= 0.7) and 0 <= row.score <= 1 for row in rows)


@pytest.mark.parametrize(
    "marked, share",
    [([(0, 0), (1, 0), (4, 1)], 0.6), ([(1, 1)], 0), ([(1, 0)], 1), ([], 0)],
)
def test_drop_fraction_includes_unlabelled_documents(spark, marked, share):
    strengths_df = make_strengths_df(spark, [0, 1, 2, 9, 10])
    assert (
        estimate_drop_fraction(strengths_df, make_labels(spark, "quality", marked))
        == share
    )
