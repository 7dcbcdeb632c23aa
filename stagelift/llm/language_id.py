"""Word-based language identification with backoff to progressively shorter character n-grams.

A word seen in any language is scored by its log frequency in each language. An out-of-vocabulary
word is scored by the mean log frequency of its longest known n-grams. The predicted language has
the highest total score over all words in the text (after Jauhiainen, Lindén and Jauhiainen, 2016).

Frequent words are broadcast. The remaining words are stored in a table and looked up with a join.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    exp,
    explode,
    get,
    inline,
    lit,
    log,
    rint,
    struct,
    when,
    xxhash64,
    zip_with,
)

from stagelift.llm.arrays import (
    HashIndex,
    to_list_array,
    mix64,
    segment_sums,
    window_hashes,
)
from stagelift.llm.columns import sanitize_utf8, unique_column_name, with_struct_fields
from stagelift.llm.frequencies import (
    WHOLE_WORD,
    count_ngrams,
    count_words,
    collect_frequent_features,
    tokenize_alphabetic,
    with_frequency,
)
from stagelift.llm.tasks import create_text_udf
from stagelift.llm.words import to_python_strings, code_points, hash_strings
from stagelift.operators.skew import lookup_join
from stagelift.sources.scratch import discard, materialize

UNDETERMINED = "und"

# A feature unseen in a language is assigned this fraction of the minimum retained frequency.
_UNSEEN_FEATURE_SMOOTHING = 0.2

# Scores are summed as integer multiples of this step so that totals do not depend on row order.
_QUANTIZATION_STEP = 2.0**-28


@dataclass(frozen=True)
class _NgramTable:
    """Features of one n-gram order, with per-language log-frequency gains over an unseen feature."""

    index: HashIndex
    languages: np.ndarray
    gains: np.ndarray

    def add_means(
        self, hashes: np.ndarray, word_ids: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Add each word's mean known-feature gain to ``scores``; return a mask of scored words."""
        hits, entries = self.index.find(hashes)
        known_counts = np.bincount(
            word_ids[hits[np.diff(hits, prepend=-1) > 0]], minlength=len(scores)
        )
        flat_indices = word_ids[hits] * scores.shape[1] + self.languages[entries]
        weights = self.gains[entries] / known_counts[word_ids[hits]]
        scores += np.bincount(flat_indices, weights, scores.size).reshape(scores.shape)
        return known_counts > 0


@dataclass(frozen=True)
class _Scorer:
    """Sorted ``languages`` and a table of frequent features per n-gram order, whole words first."""

    languages: list[str]
    levels: list[_NgramTable]

    def score(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return each text's per-language ``totals`` and the hashes of words scored by backoff.

        A text with no words has empty totals.
        """
        words = tokenize_alphabetic(texts)
        hashes = hash_strings(words.vocabulary)
        scores, is_frequent = self._word_scores(words.vocabulary, hashes)
        quantized = np.rint(scores.T / _QUANTIZATION_STEP).astype(np.int64)
        totals = np.array(
            [segment_sums(row[words.codes], words.bounds) for row in quantized]
        ).T
        nonempty_rows = np.flatnonzero(words.counts)
        backoff_indices = np.flatnonzero(~is_frequent[words.codes])
        return {
            "totals": to_list_array(
                totals[nonempty_rows].ravel(),
                nonempty_rows.repeat(len(quantized)),
                len(texts),
            ),
            "guessed": to_list_array(
                hashes.view(np.int64)[words.codes[backoff_indices]],
                words.owners[backoff_indices],
                len(texts),
            ),
        }

    def _word_scores(
        self, vocabulary: pa.Array, hashes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        scores = np.zeros((len(vocabulary), len(self.languages)))
        word_ids = np.arange(len(vocabulary))
        is_frequent = is_scored = self.levels[WHOLE_WORD].add_means(
            hashes, word_ids, scores
        )

        oov_words = vocabulary.filter(~is_scored)
        char_hashes = mix64(
            code_points("".join(f" {word} " for word in to_python_strings(oov_words)))
        )
        char_to_word = np.repeat(
            word_ids[~is_scored], pc.utf8_length(oov_words).to_numpy() + 2
        )
        for order in range(len(self.levels) - 1, 0, -1):
            ngrams = window_hashes(char_hashes, order)
            within_word = np.flatnonzero(
                char_to_word[: len(ngrams)] == char_to_word[order - 1 :]
            )
            is_scored = self.levels[order].add_means(
                ngrams[within_word], char_to_word[within_word], scores
            )
            char_hashes = char_hashes[~is_scored[char_to_word]]
            char_to_word = char_to_word[~is_scored[char_to_word]]
        return scores, is_frequent


@dataclass(frozen=True)
class LanguageModel:
    """A ``scorer`` to broadcast and a lookup table of the ``rare`` words it excludes.

    Each row holds a ``word`` hash and ``corrections`` that convert its n-gram scores to word scores.
    """

    scorer: _Scorer
    rare: DataFrame | None

    @property
    def languages(self) -> list[str]:
        return self.scorer.languages


def fit_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    max_order: int = 4,
    min_frequency: float = 2e-6,
) -> LanguageModel:
    """Fit a model from the word and n-gram counts of ``docs`` with a non-null ``label_col``.

    All words are retained. Those that reach ``min_frequency`` in any language are broadcast with
    their counts in every language, and the rest are materialized. Out-of-vocabulary words are
    scored using the n-grams that reach ``min_frequency``.
    """
    word_counts = materialize(count_words(docs, col(label_col)), "words")
    words = with_frequency(word_counts)
    min_frequency_by_lang = dict(
        words.groupBy("group").agg(F.min("frequency")).collect()
    )
    languages = sorted(min_frequency_by_lang)
    unseen_word_frequency = _UNSEEN_FEATURE_SMOOTHING * min(
        [min_frequency, *min_frequency_by_lang.values()]
    )
    frequent_words = (
        words.where(col("frequency") >= min_frequency).select("feature").distinct()
    )
    frequent_words = materialize(frequent_words, "frequent")
    frequent_table = words.join(frequent_words, "feature", "semi").toArrow()
    ngrams = collect_frequent_features(
        count_ngrams(word_counts, max_order), min_frequency
    )

    def build_level(
        table: pa.Table, order: int, unseen_frequency: float
    ) -> _NgramTable:
        features = table.filter(pc.field("order") == order)
        return _NgramTable(
            HashIndex(_feature_hashes(features["feature"].combine_chunks(), order)),
            pc.index_in(features["group"], pa.array(languages, pa.string())).to_numpy(),
            np.log(features["frequency"].to_numpy() / unseen_frequency),
        )

    levels = [
        build_level(ngrams, order, _UNSEEN_FEATURE_SMOOTHING * min_frequency)
        for order in range(1, max_order + 1)
    ]
    scorer = _Scorer(
        languages,
        [build_level(frequent_table, WHOLE_WORD, unseen_word_frequency), *levels],
    )
    corrections = None
    if any(frequency < min_frequency for frequency in min_frequency_by_lang.values()):
        rare_words = words.join(frequent_words, "feature", "anti")
        corrections = materialize(
            _compute_corrections(rare_words, scorer, unseen_word_frequency), "rare"
        )
    discard(word_counts, frequent_words)
    return LanguageModel(scorer, corrections)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its probability among the model's languages.

    Texts with no letters get ``und`` with score 0, as do all texts if the model is empty. Ties
    (for example, on an unseen script) resolve to the first language in sorted order.

    If the model has rare words, ``docs`` is scanned twice, and the first scan is eager.
    """
    if not model.languages:
        default_prediction = struct(
            lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )
        return with_struct_fields(docs, default_prediction)
    scores = _score_text(docs, model.scorer, sanitize_utf8())
    key_col = unique_column_name(docs, "text_key")
    totals_col = unique_column_name(docs, "totals")
    if model.rare is None:
        scored_docs = docs.withColumn(totals_col, scores["totals"])
    else:
        keyed_docs = docs.withColumn(key_col, xxhash64(sanitize_utf8()))
        text_scores = keyed_docs.select(
            col(key_col).alias("key"), inline(array(scores))
        )
        corrected_totals = _compute_corrected_totals(text_scores, model).toDF(
            key_col, totals_col
        )
        scored_docs = lookup_join(keyed_docs, corrected_totals, [key_col])
    return with_struct_fields(
        scored_docs, _predict_language(col(totals_col), model.languages)
    ).drop(key_col, totals_col)


def _score_text(df: DataFrame, scorer: _Scorer, text: Column) -> Column:
    schema = "totals array<long>, guessed array<long>"
    return create_text_udf(df.sparkSession, scorer.score, schema)(text)


def _compute_corrections(
    words: DataFrame, scorer: _Scorer, unseen_frequency: float
) -> DataFrame:
    """Compute each word's gain minus its n-gram backoff score, per language."""
    gain = rint(log(col("frequency") / unseen_frequency) / _QUANTIZATION_STEP).cast(
        "long"
    )
    gains = [
        F.sum(when(col("group") == lang, gain).otherwise(0))
        for lang in scorer.languages
    ]
    word_gains = words.groupBy("feature").agg(array(*gains).alias("gains"))
    return with_struct_fields(
        word_gains, _score_text(words, scorer, col("feature"))
    ).select(
        col("guessed")[0].alias("word"),
        zip_with("gains", "totals", lambda exact, backoff: exact - backoff).alias(
            "corrections"
        ),
    )


def _compute_corrected_totals(
    text_scores: DataFrame, model: LanguageModel
) -> DataFrame:
    """Deduplicate by ``key`` and apply the rare-word corrections to ``totals``."""
    deduplicated = materialize(text_scores.dropDuplicates(["key"]), "guesses")
    backoff_words = deduplicated.select("key", explode("guessed").alias("word"))
    corrections = lookup_join(backoff_words, model.rare, ["word"], "inner")
    partial_totals = deduplicated.select("key", "totals").union(
        corrections.select("key", "corrections")
    )
    totals = array(*(F.sum(get("totals", i)) for i in range(len(model.languages))))
    corrected_totals = materialize(
        partial_totals.groupBy("key").agg(totals.alias("totals")), "totals"
    )
    discard(deduplicated)
    return corrected_totals


def _predict_language(totals: Column, languages: list[str]) -> Column:
    max_score = array_max(totals)
    language = get(lit(languages), (array_position(totals, max_score) - 1).cast("int"))
    sum_exp = aggregate(
        totals, lit(0.0), lambda acc, x: acc + exp((x - max_score) * _QUANTIZATION_STEP)
    )
    return struct(
        when(max_score.isNotNull(), language)
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        when(max_score.isNotNull(), 1 / sum_exp).otherwise(0.0).alias("score"),
    )


def _feature_hashes(features: pa.Array, order: int) -> np.ndarray:
    if order == WHOLE_WORD:
        return hash_strings(features)
    return window_hashes(
        mix64(code_points("".join(to_python_strings(features)))), order
    )[::order]
