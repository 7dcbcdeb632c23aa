from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from stagelift.llm import jaccard_join
from stagelift.llm.arrays import mix64
from stagelift.llm.jaccard_join import JaccardJoin
from stagelift.llm.parity_screen import compute_parity_signature, find_candidate_groups
from stagelift.llm.prefix_tree import PrefixTree
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_word_edits,
    generate_prose,
)


@pytest.fixture(scope="module")
def texts():
    """Return edge cases, exact and near duplicates, an edit chain, boilerplate and a pair at 0.9 similarity."""
    edit_chain = [generate_prose(3, 120)]
    for step in range(12):
        edit_chain.append(apply_word_edits(edit_chain[-1], 1, step))
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *reversed(edit_chain),
        *(apply_word_edits(generate_prose(1, 150), n % 5, n) for n in range(70)),
        *(f"{generate_prose(2, 60)} {generate_prose(10 + n, n)}" for n in range(25)),
        generate_prose(1, 150).upper(),
        "a b c d e f g h i j k l",
        "a b c d e f g h i j k",
        generate_prose(4, 20_000),
        apply_word_edits(generate_prose(4, 20_000), 100, 0),
    ]


@settings(max_examples=300)
@given(
    st.lists(
        st.frozensets(st.sampled_from([0, 1, 2, 63, 64, 65, 127, 128]), min_size=1)
    ),
    st.sampled_from([Fraction(1, 3), Fraction(3, 5), Fraction(1)]),
    st.frozensets(st.sampled_from([0, 1, 64])),
)
def test_prefix_tree_finds_each_pair_once_by_first_shared_token(
    token_sets, threshold, excluded_tokens
):
    set_ids = np.arange(len(token_sets))
    sizes = np.array([len(tokens) for tokens in token_sets])
    tree = PrefixTree(
        [np.array(sorted(tokens)) for tokens in token_sets], sizes, set_ids
    )
    probe_tokens = [
        np.array(sorted(tokens - excluded_tokens), int) for tokens in token_sets
    ]
    actual_pairs = [
        (*sorted((leaf, probe)), overlap)
        for leaf, *matches in tree.join(set_ids, threshold, probe_tokens)
        for probe, overlap in zip(*matches)
    ]
    assert sorted(actual_pairs) == [
        (a, b, len(left & right))
        for (a, left), (b, right) in combinations(enumerate(token_sets), 2)
        if Fraction(len(left & right), len(left | right)) >= threshold
        and min(left & right) not in excluded_tokens
    ]


def test_parity_screen_groups_similar_sets_and_separates_disjoint_sets():
    threshold = Fraction(4, 5)
    for size in range(5, 700, 5):
        spans = [(0, size), (size // 5, size), (size, 2 * size)]
        shingle_sets = [mix64(np.arange(*span)) for span in spans]
        signatures = [
            compute_parity_signature(shingles, threshold) for shingles in shingle_sets
        ]
        groups = find_candidate_groups(
            list(map(len, shingle_sets)), signatures, threshold
        )
        assert sorted(map(sorted, groups)) == [[0, 1], [2]]


def test_groups_match_brute_force_with_small_block_size(strained_spark, texts):
    join = JaccardJoin(3, 0.9, order_bits=8, block_sets=9)
    rows = sorted(join.groups(documents(strained_spark, texts)).collect())
    assert [row[:4] for row in rows] == plain.groups(texts, 3, "0.9")


def test_large_near_duplicate_cluster_is_grouped_exactly_without_all_pairs(
    spark, texts, monkeypatch
):
    # Every tenth duplicate has enough edits that it matches few or none of the others.
    near_duplicates = [
        apply_word_edits(generate_prose(7, 300), 1 if n % 10 else 5 + n % 3, n)
        for n in range(400)
    ]
    row_counts, original_fn = [], jaccard_join._dealt

    def record_row_count(blocked_df):
        result_df = original_fn(blocked_df)
        row_counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(jaccard_join, "_dealt", record_row_count)
    join = JaccardJoin(3, 0.9, order_bits=14, block_sets=5)
    rows = sorted(join.components(documents(spark, texts + near_duplicates)).collect())
    assert rows == [row[:3] for row in plain.groups(texts + near_duplicates, 3, "0.9")]
    assert max(row_counts) < len(near_duplicates) ** 2 / join.block_sets / 2


@pytest.mark.parametrize("width, threshold", [(5, "0.8"), (2, "0.5")])
def test_pairs_and_membership_cover_all_similar_pairs(spark, texts, width, threshold):
    join = JaccardJoin(width, float(threshold), order_bits=14, block_shingles=3_000)
    pairs_df, members_df = join.pairs(documents(spark, texts))
    representatives = dict(members_df.collect())
    expected = {
        (*sorted((representatives[a], representatives[b])), similarity)
        for (a, b), similarity in plain.find_similar_pairs(
            texts, width, threshold
        ).items()
        if representatives[a] != representatives[b]
    }
    assert sorted(pairs_df.collect()) == sorted(expected)


def test_duplicates_and_empty_texts_do_not_skew_partitions(uncoalesced_spark):
    text = generate_prose(1, 200)
    other_text = generate_prose(2)
    rows = [(0, apply_word_edits(text, 1, 0)), *((n, text) for n in range(1, 401))]
    rows += [(500, other_text)] * 400 + [(n, "") for n in range(600, 1_000)]
    docs_df = uncoalesced_spark.createDataFrame(
        rows, "doc_id long, text string"
    ).coalesce(1)
    groups_df = JaccardJoin(order_bits=10).groups(docs_df)
    result_rows = groups_df.withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in result_rows).values()) < len(rows) / 8
    degree_counts = Counter(
        (row.component_id, row.n_links) for row in result_rows if row.n_links
    )
    assert degree_counts == {(0, 400): 401, (500, 399): 400}


def test_deduplicate_keeps_one_row_per_group(spark):
    text = generate_prose(1, 200)
    other_text = generate_prose(2)
    rows = [
        (8, apply_word_edits(text, 1, 0)),
        (5, text),
        (5, text),
        (None, text),
        (6, None),
        (7, ""),
    ]
    rows += [(9, other_text), (3, other_text), (9, other_text)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    deduplicated_rows = JaccardJoin(order_bits=10).deduplicate(docs_df).collect()
    assert sorted(deduplicated_rows, key=str) == [
        (3, other_text),
        (5, text),
        (6, None),
        (7, ""),
        (None, text),
    ]
