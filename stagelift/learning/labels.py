"""Text classification with a decision list (Yarowsky, 1994).

Each n-gram in the training data becomes a rule that predicts its most frequent label. A text is
classified by its highest-confidence matching rule. The model is a table with one row per n-gram,
so neither the vocabulary nor the label set has to fit on one machine, and many uninformative
words cannot outweigh a single predictive one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    trim,
    xxhash64,
    zip_with,
)

from stagelift.operators.skew import lookup_join
from stagelift.session import get_shuffle_partitions

# Rule confidence is the lower bound of the Wilson score interval at this z-score.
_CONFIDENCE_Z_SCORE = 2.0

# Punctuation and standalone numbers, such as vote counts, are treated as word separators.
_WORD_SEPARATOR_PATTERN = r"(?:[^\p{L}\p{M}\p{N}]|\b\p{N}++\b)++"

# Boundary token added to both ends of a text so that n-grams can be anchored to its start or end.
_END_MARKER = "|"


@dataclass(frozen=True)
class DecisionList:
    """Decision list classifier. Each rule has a ``phrase`` hash, ``label`` and ``confidence``."""

    inputs: Sequence[str]
    longest_phrase: int
    rules: DataFrame
    commonest_label: str | None

    @classmethod
    def learn(
        cls,
        train_df: DataFrame,
        input_cols: Sequence[str],
        label_col: str,
        longest_phrase: int = 2,
    ) -> DecisionList:
        """Train on rows with a non-null label, using n-grams of up to ``longest_phrase`` words."""
        labelled_df = train_df.where(isnotnull(label_col)).withColumn(
            "_label", col(label_col)
        )
        text_counts = labelled_df.groupBy(
            _words(input_cols).alias("_words"), "_label"
        ).count()
        ngram_counts = (
            _explode_ngrams(text_counts, longest_phrase)
            .groupBy("phrase", "_label")
            .agg(F.sum("count").alias("count"))
        )
        rules = ngram_counts.groupBy("phrase").agg(*_majority_label_aggs())

        baseline = (
            labelled_df.groupBy("_label").count().agg(*_majority_label_aggs()).first()
        )
        # Prune rules that do not outperform the majority-class baseline.
        selected_rules = rules.where(col("confidence") > lit(baseline.confidence))
        return cls(input_cols, longest_phrase, selected_rules, baseline.label)

    def predict(self, df: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Add the predicted label, which is null only if there were no labelled training rows."""
        keyed_df = df.withColumn("_words", _words(self.inputs)).withColumn(
            "_text", xxhash64("_words")
        )
        ngrams = _explode_ngrams(
            keyed_df.select("_text", "_words").distinct(), self.longest_phrase
        )
        best_label = F.min(struct(-col("confidence"), "label"))["label"]
        text_labels = (
            lookup_join(ngrams, self.rules, ["phrase"], "inner", likely_small=True)
            .groupBy("_text")
            .agg(best_label.alias("_decided"))
        )
        prediction = coalesce("_decided", lit(self.commonest_label))
        joined_df = lookup_join(
            keyed_df.drop("_words"), text_labels, ["_text"], likely_small=True
        )
        return joined_df.withColumn(output_col, prediction).drop("_text", "_decided")


def _words(input_cols: Sequence[str]) -> Column:
    """Concatenate the columns as lowercase words, with a boundary token around each column."""
    lowercased = [lower(coalesce(name, lit(""))) for name in input_cols]
    texts = [
        trim(regexp_replace(text, _WORD_SEPARATOR_PATTERN, " ")) for text in lowercased
    ]
    return concat_ws(f" {_END_MARKER} ", lit(""), *texts, lit(""))


def _explode_ngrams(df: DataFrame, max_n: int) -> DataFrame:
    """Explode ``_words`` into one row per distinct hashed n-gram of up to ``max_n`` words."""
    words = col("_words")
    hashes = [transform(words, lambda word: xxhash64(word))]
    for n in range(2, max_n + 1):
        last_words = F.slice(words, n, size(words))
        hashes.append(
            zip_with(hashes[-1], last_words, lambda acc, word: xxhash64(acc, word))
        )
    ngrams = array_distinct(concat(*hashes))
    return (
        df.repartition(get_shuffle_partitions(df.sparkSession), "_words")
        .withColumn("_words", split(trim(words), " "))
        .withColumn("phrase", explode(ngrams))
        .drop("_words")
    )


def _majority_label_aggs() -> list[Column]:
    """Build aggregates for the most frequent label (smallest on ties) and its Wilson lower bound."""
    label = F.min(struct(-col("count"), "_label"))["_label"]
    hits, total = F.max("count"), F.sum("count")
    margin = _CONFIDENCE_Z_SCORE * sqrt(
        hits * (1 - hits / total) + _CONFIDENCE_Z_SCORE**2 / 4
    )
    lower_bound = (hits + _CONFIDENCE_Z_SCORE**2 / 2 - margin) / (
        total + _CONFIDENCE_Z_SCORE**2
    )
    return [label.alias("label"), lower_bound.alias("confidence")]
