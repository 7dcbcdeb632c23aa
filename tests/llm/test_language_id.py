import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from stagelift.llm.frequencies import count_ngrams, count_words
from stagelift.llm.language_id import fit_language_model, with_language
from tests.llm.corpus import SYLLABLES, collect_by_doc_id, documents, generate_prose

# Synthetic languages.
SYLLABLES_BY_LANGUAGE = {
    "aa": SYLLABLES,
    "bb": "sch ö ung ein ba ke".split(),
    "cc": "да нет по ра".split(),
}


@pytest.fixture(scope="module")
def tiny_model(spark):
    texts = ["abcd abcd abcd xy", "abcd zzzz zzzz zzzz", "qqq"]
    return fit_language_model(
        documents(spark, texts, lang=["a", "z", None]), min_frequency=0.01
    )


def test_identifies_language_of_unseen_three_word_texts(spark):
    langs = list(SYLLABLES_BY_LANGUAGE) * 10
    training_texts = [
        generate_prose(n, 60, SYLLABLES_BY_LANGUAGE[lang])
        for n, lang in enumerate(langs)
    ]
    unseen_texts = [
        generate_prose(100 + n, 3, SYLLABLES_BY_LANGUAGE[lang]).upper()
        for n, lang in enumerate(langs)
    ]
    model = fit_language_model(documents(spark, training_texts, lang=langs))
    assert (
        collect_by_doc_id(
            with_language(documents(spark, unseen_texts), model), "lang_pred"
        )
        == langs
    )


@pytest.mark.parametrize(
    "text, lang, score",
    [
        ("abcd", "a", 0.75),
        ("ABCD, abcd!", "a", 0.9),
        # Out-of-vocabulary words back off to the 4-gram " abc", or to the unigram "y" and padding spaces.
        ("abcq", "a", (3 / 10) / (3 / 10 + 1 / 12)),
        ("kyk", "a", 1 / (1 + math.cbrt((0.002 * 22) * (22 / 24) ** 2))),
        ("12 !?", "und", 0),
        (None, "und", 0),
    ],
)
def test_scores_use_longest_known_features(spark, tiny_model, text, lang, score):
    row = with_language(documents(spark, [text]), tiny_model).first()
    assert (row.lang_pred, row.score) == (lang, pytest.approx(score))


def test_long_text_is_not_truncated(spark, tiny_model):
    docs_df = documents(spark, ["abcd " * 100_000 + "zzzz " * 200_000])
    assert with_language(docs_df, tiny_model).first().lang_pred == "z"


def test_rare_words_are_scored_by_word_frequency(any_spark):
    # Synthetic languages. "abcz" is rare in "z" and resembles "abcd", which is frequent in "a".
    training_texts = ["abcd " * 99 + "both", "zzzz " * 95 + "abcz abcd both both both"]
    model = fit_language_model(
        documents(any_spark, training_texts, lang=["a", "z"]), min_frequency=0.1
    )
    expected = [
        ("abcz", "z", 5 / 6),
        ("abcz", "z", 5 / 6),
        ("Abcz, abcz", "z", 25 / 26),
        ("both", "z", 3 / 4),
        ("abcd", "a", 99 / 100),
        ("abcd both", "a", 33 / 34),
        (None, "und", 0),
    ]
    texts, langs, scores = map(list, zip(*expected))
    predictions_df = with_language(documents(any_spark, texts), model)
    assert collect_by_doc_id(predictions_df, "lang_pred") == langs
    assert collect_by_doc_id(predictions_df, "score") == pytest.approx(scores)


def test_ties_are_broken_alphabetically(spark):
    docs_df = documents(spark, ["same", "same"], lang=["y", "x"])
    row = with_language(docs_df, fit_language_model(docs_df)).first()
    assert (row.lang_pred, row.score) == ("x", 0.5)


def test_ngram_counts_match_brute_force(spark):
    word_counts_df = count_words(
        documents(spark, ["Été, été à 𐐨𐐩", "banana a"]), lit("all")
    )
    padded_words = [f" {word} " for word in "été été à 𐐨𐐩 banana a".split()]
    ngrams = (
        w[i : i + n]
        for w in padded_words
        for n in (1, 2, 3)
        for i in range(len(w) - n + 1)
    )
    assert dict(
        count_ngrams(word_counts_df, 3).select("feature", "count").collect()
    ) == Counter(ngrams)
