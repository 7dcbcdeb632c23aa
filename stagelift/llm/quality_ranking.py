"""Quality scoring with a Bradley-Terry model trained on pairwise document preferences.

A document's *strength* is a weighted sum of its text features, and it is preferred to another
with probability ``sigmoid(difference in strength)``. The weights minimise the logistic loss of the
observed preferences. Strengths are only relative, so the threshold between good and bad documents
is set at a quantile of the strengths of the whole corpus.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, explode, floor, lit, sequence, xxhash64

from stagelift.llm.columns import sanitize_utf8, with_struct_fields
from stagelift.llm.fitting import (
    binary_labels,
    log_loss,
    logistic,
    minimize,
    sample_labels,
    join_texts,
)
from stagelift.llm.tasks import create_text_udf
from stagelift.llm.text_statistics import text_statistics
from stagelift.llm.words import TokenizedBatch

_WORD_BUCKETS = 256
_RATIO_FEATURES = (
    ("n_symbols", "word_chars"),
    ("n_letters", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_exclamations", "word_chars"),
    ("n_stops", "word_chars"),
    ("n_words", "word_chars"),
    ("n_plain_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_echoed_words", "n_words"),
    ("n_top_word", "n_words"),
    ("n_lines", "n_words"),
    ("n_dup_lines", "n_lines"),
)
_NUM_FEATURES = 1 + 2 * len(_RATIO_FEATURES) + _WORD_BUCKETS

# Hashed word features are numerous and individually weak, so scale them to regularise them more.
_WORD_SCALE = 0.25

# Strengths are binned at this width, so their range bounds the size of a histogram.
_HISTOGRAM_BIN_WIDTH = 1e-3


@dataclass(frozen=True)
class QualityRanker:
    """Linear ranking model. All feature weights are 0 if there was no training data."""

    weights: np.ndarray

    def strengths(self, texts: pa.Array) -> dict[str, np.ndarray]:
        return {"strength": (_extract_features(texts) * self.weights).sum(axis=1)}


def preferences_from_labels(
    labels: DataFrame,
    label_col: str = "quality",
    per_label: int = 4_000,
    opponents: int = 8,
) -> DataFrame:
    """Build pairs of a ``winner`` labelled 1 and a ``loser`` labelled 0 from a bounded sample.

    Samples at most ``per_label`` documents per label and pairs each, round-robin, with
    ``opponents`` documents of the other label. Returns no pairs unless both labels occur.
    """
    sample = sample_labels(binary_labels(labels, label_col), per_label)
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy(xxhash64("doc_id"))
    )
    numbered = labels.sparkSession.createDataFrame(
        sample.withColumn("seat", row_number).toArrow()
    )
    winners = numbered.where("label = 1")
    losers = numbered.where("label = 0")
    n_groups = max(min(winners.count(), losers.count()), 1)
    offsets = explode(sequence(lit(1), lit(min(opponents, n_groups)))).alias("turn")
    left = winners.select("doc_id", "seat", offsets).select(
        F.col("doc_id").alias("winner"),
        ((F.col("seat") + F.col("turn")) % n_groups).alias("table"),
    )
    right = losers.select(
        F.col("doc_id").alias("loser"), (F.col("seat") % n_groups).alias("table")
    )
    return left.join(right, "table").select("winner", "loser")


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 32_000,
    penalty: float = 0.01,
) -> QualityRanker:
    """Fit a ranker on at most ``max_pairs`` (``winner``, ``loser``) id pairs from ``preferences``.

    Pairs with a null id or an unknown document are ignored. Contradictory pairs cancel out.
    """
    shuffled = (
        preferences.select("winner", "loser")
        .dropna()
        .orderBy(xxhash64("winner", "loser"))
    )
    pairs = shuffled.limit(max_pairs).toArrow()
    ids = pc.unique(pa.chunked_array(pairs[0].chunks + pairs[1].chunks, pairs[0].type))
    sample = join_texts(
        docs.sparkSession.createDataFrame(pa.table({"doc_id": ids})), docs
    )
    featurize = create_text_udf(
        docs.sparkSession, _extract_feature_lists, "features array<float>"
    )
    featurized = sample.select(
        "doc_id", featurize("text")["features"].alias("features")
    ).toArrow()
    featurized = featurized.sort_by("doc_id")

    features = (
        pc.list_flatten(featurized["features"]).to_numpy().reshape(-1, _NUM_FEATURES)
    )
    indices = [
        pc.index_in(col, featurized["doc_id"].combine_chunks()) for col in pairs.columns
    ]
    winners, losers = (
        col.to_numpy() for col in pa.table(indices, ["w", "l"]).drop_null().columns
    )
    return QualityRanker(
        _fit_bradley_terry(features.astype(float), winners, losers, penalty)
    )


def with_strength(docs: DataFrame, ranker: QualityRanker) -> DataFrame:
    """Add a ``strength`` column. Identical texts tie, and an empty text has strength 0."""
    strength_udf = create_text_udf(
        docs.sparkSession, ranker.strengths, "strength double"
    )
    return with_struct_fields(docs, strength_udf(sanitize_utf8()))


def estimate_drop_fraction(
    df: DataFrame, labels: DataFrame, label_col: str = "quality"
) -> float:
    """Return the fraction of all documents to drop that misclassifies the fewest labelled ones.

    If several thresholds tie, uses the midpoint of their strengths. Returns 0 without labels.
    """
    labelled = df.select("doc_id", "strength").join(
        binary_labels(labels, label_col), "doc_id"
    )
    bins, net_positives = _histogram(labelled, F.sum(2 * F.col("label") - 1))
    errors = np.concatenate(([0], np.cumsum(net_positives)))
    best = np.flatnonzero(errors == errors.min())
    if best[0] == 0 or best[-1] == len(bins):
        return float(best[0] > 0)
    threshold = (bins[best[0] - 1] + bins[best[-1]] + 1) / 2 * _HISTOGRAM_BIN_WIDTH
    return df.agg(avg((F.col("strength") < threshold).cast("double"))).first()[0]


def threshold_at_quantile(
    df: DataFrame, drop_fraction: float, score_at_cut: float = 0.5
) -> DataFrame:
    """Add a 0 to 1 ``score`` and ``kept``, false for the bottom ``drop_fraction`` by strength.

    The score's odds are the odds of being preferred to a document at the threshold, times the odds
    of ``score_at_cut``. Rows in the same 0.001-wide strength bin tie, and all are kept if any is.
    """
    if not 0 <= drop_fraction <= 1:
        raise ValueError("The share to drop must be between 0 and 1")
    bins, counts = _histogram(df, count("*"))
    cutoff_idx = np.searchsorted(
        np.cumsum(counts), round(drop_fraction * counts.sum()), "right"
    )
    edges = (
        np.concatenate((bins[:1] - 2, bins, bins[-1:] + 2))
        if len(bins)
        else np.zeros(2)
    )
    threshold = (
        float(edges[cutoff_idx] + edges[cutoff_idx + 1] + 1) / 2 * _HISTOGRAM_BIN_WIDTH
    )
    score = logistic(
        F.col("strength") - threshold + math.log(score_at_cut / (1 - score_at_cut))
    )
    return df.withColumns({"score": score, "kept": F.col("strength") >= threshold})


def _histogram(df: DataFrame, agg_expr) -> tuple[np.ndarray, np.ndarray]:
    bin_col = floor(F.col("strength") / _HISTOGRAM_BIN_WIDTH).alias("step")
    histogram = df.groupBy(bin_col).agg(agg_expr).toArrow().sort_by("step")
    return histogram[0].to_numpy(), histogram[1].to_numpy()


def _extract_features(texts: pa.Array) -> np.ndarray:
    words = TokenizedBatch(texts)
    counts = text_statistics(texts, words)
    ratios = np.column_stack(
        [counts[num] / (counts[denom] + 1) for num, denom in _RATIO_FEATURES]
    )
    indices = words.owners * _WORD_BUCKETS + (words.hashes % _WORD_BUCKETS).astype(
        np.int64
    )
    buckets = np.bincount(indices, minlength=len(texts) * _WORD_BUCKETS).reshape(
        -1, _WORD_BUCKETS
    )
    word_features = np.sqrt(buckets / (words.counts[:, None] + _WORD_BUCKETS))
    log_length = np.log1p(words.counts) / 10
    return np.column_stack(
        (log_length, ratios, np.sqrt(ratios), _WORD_SCALE * word_features)
    )


def _extract_feature_lists(texts: pa.Array) -> dict[str, list]:
    return {"features": list(_extract_features(texts).astype(np.float32))}


def _fit_bradley_terry(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray, penalty: float
) -> np.ndarray:
    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        # The weighted difference of two documents' features is the difference of their strengths.
        strengths = features @ weights
        n_docs = len(features)
        loss, pair_grad = log_loss(strengths[winners] - strengths[losers])
        doc_grad = np.bincount(winners, pair_grad, n_docs) - np.bincount(
            losers, pair_grad, n_docs
        )
        return (
            loss + penalty * weights @ weights / 2,
            doc_grad @ features + penalty * weights,
        )

    return minimize(objective, np.zeros(_NUM_FEATURES))
