"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the directory containing
``documents``, ``labels`` and ``benchmark``. All stages except the last preserve the input columns,
regardless of their names. Null and empty texts are never filtered out or deduplicated, and each
produces one chunk in the final stage. An empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from stagelift.llm.credentials import redact_credentials
from stagelift.llm.decontamination import drop_contaminated
from stagelift.llm.jaccard_join import JaccardJoin
from stagelift.llm.packing import pack
from stagelift.llm.queries import (
    MAX_SEQUENCE_LENGTH,
    train_toxicity_model,
    build_training_chunks,
)
from stagelift.llm.toxicity import drop_toxic
from stagelift.sources.dataset import Dataset
from stagelift.sources.scratch import discard, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop documents scoring 0.5 or more."""
    return drop_toxic(docs, train_toxicity_model(Dataset(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles have a Jaccard similarity of at least 0.8.

    Keeps the lowest id in each cluster and one copy of a repeated row. All null-id rows are kept.
    """
    return JaccardJoin(width=5, threshold=0.8).deduplicate(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, Dataset(spark, sf_dir).read("benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each part of a credential with ``[REDACTED]``. No documents are dropped."""
    return redact_credentials(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ``ids``, sequence and offset within the sequence."""
    return pack(build_training_chunks(docs), MAX_SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each in the shared scratch directory."""
    docs = Dataset(spark, sf_dir).read("documents")
    previous_outputs = []
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
        discard(*previous_outputs)
        previous_outputs = [docs]
    return docs
