"""Corpus-wide word and character n-gram counts.

A word is a lowercased run of letters. It is padded with a space at each end to form its n-grams.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    left,
    length,
    lit,
    regexp_extract_all,
    sequence,
)

from stagelift.llm.arrays import factorize
from stagelift.llm.columns import sanitize_utf8
from stagelift.llm.tasks import map_slices
from stagelift.llm.words import TokenizedBatch
from stagelift.operators.skew import lookup_join
from stagelift.sources.scratch import discard, materialize

# The ``order`` value for whole words. An n-gram has order n.
WHOLE_WORD = 0

# A task merges and flushes its partial counts once it has buffered more than this many.
_MAX_PENDING_COUNTS = 600_000


def tokenize_alphabetic(texts: pa.Array) -> TokenizedBatch:
    return TokenizedBatch(pc.utf8_lower(texts), str.isalpha)


def count_words(docs: DataFrame, group: Column) -> DataFrame:
    """Return the ``count`` of each word (``feature``) in each non-null ``group`` of documents."""
    texts = docs.select(
        group.cast("string").alias("group"), sanitize_utf8().alias("text")
    ).dropna()
    partial_counts = map_slices(
        texts, _count_partition, "group string, feature string, count long"
    )
    counts = partial_counts.groupBy("group", "feature").agg(
        F.sum("count").alias("count")
    )
    return counts.withColumn("order", lit(WHOLE_WORD))


def count_ngrams(word_counts: DataFrame, max_order: int) -> DataFrame:
    """Count character n-grams of orders 1 to ``max_order`` from :func:`count_words` output."""
    # Extract only the longest n-gram at each position. The shorter ones are its prefixes.
    longest_ngrams = regexp_extract_all(
        concat(lit(" "), "feature", lit(" ")), lit(f"(?=(.{{1,{max_order}}})).")
    )
    total = F.sum("count").alias("count")
    exploded = word_counts.select(
        "group", "count", explode(longest_ngrams).alias("onward")
    )
    counts = exploded.groupBy("group", "onward").agg(total)
    by_order = counts.withColumn("order", explode(sequence(lit(1), length("onward"))))
    ngram = left("onward", "order").alias("feature")
    return by_order.groupBy("group", "order", ngram).agg(total)


def with_frequency(counts: DataFrame) -> DataFrame:
    """Add the relative ``frequency`` within each group and order. Scans ``counts`` twice."""
    totals = counts.groupBy("group", "order").agg(F.sum("count").alias("total"))
    frequency = (col("count") / col("total")).alias("frequency")
    joined = lookup_join(counts, totals, ["group", "order"], likely_small=True)
    return joined.select("group", "order", "feature", "count", frequency)


def collect_frequent_features(counts: DataFrame, min_frequency: float) -> pa.Table:
    """Collect features whose ``frequency`` in their group and order is at least ``min_frequency``.

    Each group and order yields at most ``1 / min_frequency`` rows, regardless of corpus size.
    """
    counts = materialize(counts, "counts")
    frequent = with_frequency(counts).where(col("frequency") >= min_frequency).toArrow()
    discard(counts)
    return frequent


def _count_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    pending: list[pa.Table] = []
    for batch in slices:
        pending.append(_count_slice(batch))
        if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
            yield _merge_counts(pending)
            pending = []
    if pending:
        yield _merge_counts(pending)


def _count_slice(batch: pa.RecordBatch) -> pa.Table:
    words = tokenize_alphabetic(batch["text"])
    groups = batch["group"].dictionary_encode()
    num_groups = len(groups.dictionary)
    codes, keys = factorize(
        words.codes * num_groups + groups.indices.to_numpy()[words.owners]
    )
    return pa.table(
        {
            "group": groups.dictionary.take(keys % num_groups),
            "feature": words.vocabulary.take(keys // num_groups).cast(pa.string()),
            "count": np.bincount(codes),
        }
    )


def _merge_counts(tables: list[pa.Table]) -> dict:
    grouped = pa.concat_tables(tables).group_by(["group", "feature"], use_threads=False)
    summed = grouped.aggregate([("count", "sum")]).rename_columns(
        {"count_sum": "count"}
    )
    return {name: summed[name].combine_chunks() for name in summed.column_names}
