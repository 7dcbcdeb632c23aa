"""Shared training utilities: bounded label sampling and logistic regression."""

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, exp, xxhash64

from stagelift.llm.columns import sanitize_utf8


def in_fold(num_folds: int, fold: int) -> Column:
    """Test if the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``.

    Null ids belong to no fold.
    """
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``. Only 0 and 1 are used, and conflicts resolve to 1."""
    non_null = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).dropna()
    return (
        non_null.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def sample_labels(labels: DataFrame, max_per_class: int) -> DataFrame:
    """Deterministically sample up to ``max_per_class`` rows per class of :func:`binary_labels`."""
    class_samples = (
        labels.where(col("label") == value)
        .orderBy(xxhash64("doc_id"))
        .limit(max_per_class)
        for value in (0, 1)
    )
    return reduce(DataFrame.unionByName, class_samples)


def join_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Join a bounded ``sample`` to its documents' ``text``, taking the minimum for duplicate ids.

    The sample is broadcast, so only the sampled texts are shuffled.
    """
    texts = docs.select("doc_id", sanitize_utf8().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    return texts.groupBy(*sample.columns).agg(F.min("text").alias("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def logistic(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


def log_loss(margins: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the total logistic loss and its gradient. Correct predictions have margins above 0."""
    return np.logaddexp(0, -margins).sum(), -sigmoid(-margins)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
    lower_bound: np.ndarray | float = -np.inf,
    max_iter: int = 400,
) -> np.ndarray:
    """Minimize a convex ``objective``, which returns (value, gradient), subject to ``lower_bound``.

    Uses accelerated projected gradient descent with a backtracking line search.
    """
    point = lookahead = initial_point
    step_size, momentum_steps = 1.0, 0
    for _ in range(max_iter):
        value, gradient = objective(lookahead)
        while True:
            delta = (
                np.maximum(lookahead - step_size * gradient, lower_bound) - lookahead
            )
            quadratic_bound = value + gradient @ delta + delta @ delta / (2 * step_size)
            if objective(lookahead + delta)[0] <= quadratic_bound + 1e-9:
                break
            step_size /= 2
        previous, point = point, lookahead + delta
        if np.abs(delta).max() < 1e-5 * step_size:
            break
        momentum_steps = 0 if delta @ (point - previous) < 0 else momentum_steps + 1
        lookahead = point + momentum_steps / (momentum_steps + 3) * (point - previous)
        step_size *= 1.1
    return point
