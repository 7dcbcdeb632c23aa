"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba ke mi no ru sa te li do van tor pel".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n\n",
    "one",
    "One  TWO",
    "\x00",
    "12345 !!! ...",
    "ÉCOLE école İstanbul ǅ ΟΔΟΣ J̌ é",
    " no break here\x85 \x1c",
    "😀 😀 😀 😀 😀 日本語のテキスト",
    "same line\nsame line\n \n \nsame line\r\nsame line",
]


def generate_prose(
    seed: int, n_words: int = 80, syllables: list[str] = SYLLABLES
) -> str:
    """Generate synthetic sentences with little n-gram overlap between different seeds."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 9]) for start in range(0, n_words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def apply_word_edits(text: str, n_edits: int, seed: int) -> str:
    """Apply ``n_edits`` random word substitutions or deletions to ``text``."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["", "other", f"new{seed}"])
    return " ".join(words)


def documents(
    spark: SparkSession, texts: list, ids: list | None = None, **extra_columns: list
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns. IDs default to a sequence from 0."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    extra_arrays = {
        name: pa.array(values, pa.string()) for name, values in extra_columns.items()
    }
    return spark.createDataFrame(pa.table(columns | extra_arrays))


def make_labels(spark: SparkSession, column: str, pairs: list[tuple]) -> DataFrame:
    ids, values = zip(*pairs) if pairs else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), column: pa.array(values, pa.int32())}
    )
    return spark.createDataFrame(table)


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect the values of ``column``, sorted by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[1].to_pylist()
