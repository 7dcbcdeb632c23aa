"""Toxicity scoring that is robust to obfuscated spelling.

Texts are first deobfuscated by :mod:`stagelift.llm.deobfuscation`, then scored by logistic
regression on feature densities. The features (``cues``) are words and stems that are much more
frequent in documents labelled toxic than in clean ones. There is no built-in word list, so the
model is language-agnostic. A long text is scored on its most toxic passage, so that surrounding
clean text cannot dilute the score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, log, xxhash64

from stagelift.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from stagelift.llm.columns import sanitize_utf8, with_struct_fields
from stagelift.llm.deobfuscation import (
    CharacterModel,
    fit_character_model,
    with_restored_text,
)
from stagelift.llm.fitting import (
    binary_labels,
    log_loss,
    minimize,
    sample_labels,
    sigmoid,
    join_texts,
)
from stagelift.llm.frequencies import tokenize_alphabetic
from stagelift.llm.tasks import map_slices, create_text_udf
from stagelift.llm.words import TokenizedBatch
from stagelift.sources.scratch import discard, materialize

_STEM_LENGTHS = range(4, 9)

# Densities are per 150 words. Lengths are smoothed by 50 so one word cannot dominate a short text.
_DENSITY_WORDS, _PADDING_WORDS = 150, 50

# A passage is a sliding window of this many words. A shorter text is a single passage.
_PASSAGE_WORDS = 300

# Passages are compared in fixed point with this step, so rounding does not depend on the batch.
_QUANTIZATION_STEP = 2.0**-24

# Minimum ratio of a feature's frequency in toxic documents to its frequency in clean ones.
_MIN_ENRICHMENT = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression toxicity classifier with non-negative weights.

    ``cues`` holds the feature terms: whole words have a trailing space and stems do not.
    """

    characters: CharacterModel
    cues: pa.Array
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        restored = self.characters.restore(texts)["restored_text"]
        row_indices, feature_ids, densities = _compute_feature_densities(
            self.cues, self.weights, restored
        )
        weighted_sums = np.bincount(
            row_indices, self.weights[feature_ids] * densities, len(texts)
        )
        return {"score": sigmoid(self.bias + weighted_sums)}


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_per_label: int = 4_000,
    max_features: int = 1_000,
    l2_penalty: float = 0.02,
) -> ToxicityModel:
    """Fit the character model on all ``docs`` and the classifier on a labelled sample.

    The sample has at most ``max_per_label`` documents per class. Null labels and labels without a
    matching document are ignored. Unless both classes are present, no features are selected and
    every text gets the same score, which is below 0.5.
    """
    char_model = fit_character_model(docs)
    sample_df = join_texts(
        sample_labels(binary_labels(labels, label_col), max_per_label), docs
    )
    restored_df = with_restored_text(sample_df, char_model)
    train_df = materialize(
        restored_df.select("label", col("restored_text").alias("text")), "sample"
    )
    cues, significance = _select_features(train_df, max_features)
    # Scale down less significant features so that they are regularized more strongly.
    scales = np.sqrt(significance / significance.max(initial=1))

    # Fit on full texts to locate the most toxic passages, then refit on those passages.
    initial_weights, _ = _fit_logistic_regression(
        _collect_densities(train_df, cues, None), scales, l2_penalty
    )
    weights, bias = _fit_logistic_regression(
        _collect_densities(train_df, cues, initial_weights), scales, l2_penalty
    )
    discard(train_df)
    return ToxicityModel(char_model, cues, weights, bias)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column from 0 to 1. Null or empty texts get the model's minimum score."""
    return with_struct_fields(docs, _score_text(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Drop rows that score at or above ``threshold`` and return the rest unchanged."""
    return docs.where(_score_text(docs, model)["score"] < threshold)


def _score_text(docs: DataFrame, model: ToxicityModel) -> Column:
    return create_text_udf(docs.sparkSession, model.score, "score double")(
        sanitize_utf8()
    )


def _iter_terms(words: TokenizedBatch) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield (vocabulary codes, terms) for whole words, then for stems of each length."""
    vocabulary = words.vocabulary.cast(pa.string())
    lengths = pc.utf8_length(vocabulary).to_numpy()
    yield np.arange(len(vocabulary)), pc.binary_join_element_wise(vocabulary, " ", "")
    for length in _STEM_LENGTHS:
        codes = np.flatnonzero(lengths >= length)
        yield codes, pc.utf8_slice_codeunits(vocabulary.take(codes), 0, length)


def _count_terms(slices: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in slices:
        words = tokenize_alphabetic(batch["text"])
        flat_indices = (2 * words.codes + batch["label"].to_numpy()[words.owners])[
            ~words.echoes
        ]
        counts = np.bincount(flat_indices, minlength=2 * len(words.vocabulary)).reshape(
            -1, 2
        )
        for codes, terms in _iter_terms(words):
            encoded = terms.dictionary_encode()
            clean, toxic = (
                np.bincount(encoded.indices.to_numpy(), n) for n in counts[codes].T
            )
            yield {"term": encoded.dictionary, "clean": clean, "toxic": toxic}


def _select_features(
    train_df: DataFrame, max_features: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the terms most associated with toxic documents and their log-likelihood ratios."""
    partial_counts_df = map_slices(
        train_df, _count_terms, "term string, clean double, toxic double"
    )
    sum_exprs = [
        coalesce(F.sum(label), lit(0.0)).alias(label) for label in ("clean", "toxic")
    ]
    counts_df = materialize(partial_counts_df.groupBy("term").agg(*sum_exprs), "terms")
    total_clean, total_toxic = counts_df.agg(*sum_exprs).first()

    prior = (total_toxic + 1) / (total_clean + total_toxic + 2)
    clean, toxic = col("clean"), col("toxic")
    toxic_rate = (toxic + prior) / (clean + toxic + 1)
    significance = toxic * log(toxic_rate / prior) + clean * log(
        (1 - toxic_rate) / (1 - prior)
    )
    top_terms = (
        counts_df.where(
            (toxic > 1)
            & (toxic_rate / (1 - toxic_rate) > _MIN_ENRICHMENT * prior / (1 - prior))
        )
        .select("term", significance.alias("significance"))
        .orderBy(desc("significance"), "term")
        .limit(max_features if total_clean else 0)
        .toArrow()
    )
    discard(counts_df)
    return top_terms["term"].combine_chunks(), top_terms["significance"].to_numpy()


def _compute_feature_densities(
    cues: pa.Array, weights: np.ndarray | None, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse feature matrix as sorted COO arrays: row indices, feature ids, densities.

    Consecutive repeats of a word count once. Densities cover each text's most toxic passage
    according to ``weights``, or the full text if ``weights`` is None.
    """
    words = tokenize_alphabetic(texts)
    stride = max(len(cues), 1)
    matches = []
    deduped_codes = words.codes[~words.echoes]
    lengths = segment_sums(~words.echoes, words.bounds)
    for codes, terms in _iter_terms(words):
        code_to_feature = np.full(len(words.vocabulary), -1)
        code_to_feature[codes] = pc.index_in(terms, cues).fill_null(-1).to_numpy()
        positions = np.flatnonzero((code_to_feature >= 0)[deduped_codes])
        matches.append((positions, code_to_feature[deduped_codes[positions]]))
    positions, feature_ids = np.concatenate(matches, axis=1)
    row_indices = words.owners[~words.echoes][positions]
    if weights is not None:
        starts = _find_most_toxic_passages(
            np.bincount(positions, weights[feature_ids], len(deduped_codes)), lengths
        )[row_indices]
        in_passage = (starts <= positions) & (positions < starts + _PASSAGE_WORDS)
        row_indices = row_indices[in_passage]
        feature_ids = feature_ids[in_passage]
        lengths = np.minimum(lengths, _PASSAGE_WORDS)
    flat_indices, counts = np.unique(
        row_indices * stride + feature_ids, return_counts=True
    )
    row_indices = flat_indices // stride
    return (
        row_indices,
        flat_indices % stride,
        counts * _DENSITY_WORDS / (lengths[row_indices] + _PADDING_WORDS),
    )


def _find_most_toxic_passages(
    word_weights: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the start word index of each text's highest-weight passage (the earliest on ties)."""
    prefix_sums = sizes_to_offsets(
        np.rint(word_weights / _QUANTIZATION_STEP).astype(np.int64)
    )
    widths = np.minimum(lengths, _PASSAGE_WORDS)
    passage_counts = lengths - widths + 1
    starts = concat_ranges(sizes_to_offsets(lengths)[:-1], passage_counts)
    offsets = sizes_to_offsets(passage_counts)
    row_indices = offsets_to_segment_ids(offsets)
    totals = prefix_sums[starts + widths[row_indices]] - prefix_sums[starts]
    max_indices = np.flatnonzero(
        totals == np.maximum.reduceat(totals, offsets[:-1])[row_indices]
    )
    return starts[max_indices[np.searchsorted(max_indices, offsets[:-1])]]


def _collect_densities(
    train_df: DataFrame, cues: pa.Array, weights: np.ndarray | None
) -> pa.Table:
    schema = "cues array<int>, densities array<float>"
    density_udf = create_text_udf(
        train_df.sparkSession, partial(_compute_density_lists, cues, weights), schema
    )
    features_df = with_struct_fields(train_df, density_udf("text")).withColumn(
        "text", xxhash64("text")
    )
    return features_df.toArrow().sort_by(
        [("text", "ascending"), ("label", "ascending")]
    )


def _compute_density_lists(
    cues: pa.Array, weights: np.ndarray | None, texts: pa.Array
) -> dict[str, pa.Array]:
    row_indices, feature_ids, densities = _compute_feature_densities(
        cues, weights, texts
    )
    return {
        "cues": to_list_array(feature_ids.astype(np.int32), row_indices, len(texts)),
        "densities": to_list_array(
            densities.astype(np.float32), row_indices, len(texts)
        ),
    }


def _fit_logistic_regression(
    examples: pa.Table, scales: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, float]:
    row_indices = pc.list_parent_indices(examples["cues"]).to_numpy()
    feature_ids = pc.list_flatten(examples["cues"]).to_numpy()
    values = pc.list_flatten(examples["densities"]).to_numpy() * scales[feature_ids]
    signs = 2.0 * examples["label"].to_numpy() - 1

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        logits = (
            np.bincount(row_indices, values * weights[feature_ids], len(signs)) + bias
        )
        loss, margin_grads = log_loss(signs * logits)
        weight_grads = np.bincount(
            feature_ids, values * (signs * margin_grads)[row_indices], len(scales)
        )
        gradient = np.append(weight_grads + l2_penalty * weights, signs @ margin_grads)
        return loss + l2_penalty * weights @ weights / 2, gradient

    lower_bounds = np.append(np.zeros(len(scales)), -np.inf)
    params = minimize(objective, np.zeros(len(lower_bounds)), lower_bounds)
    # Cap the bias so a text with no features is never toxic, whatever the sample's class balance.
    return params[:-1] * scales, min(float(params[-1]), -1.0)
