"""Named queries that apply the corpus operators to a folder of tables.

They read ``documents``, ``labels``, ``benchmark`` and ``pages``. Supervised queries exclude one
fold of the documents from training and flag it as ``held_out`` for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
)

from stagelift.llm import quality_ranking, quality_rules
from stagelift.llm.credentials import DETECTORS, get_full_match_spans, with_credentials
from stagelift.llm.decontamination import with_overlap
from stagelift.llm.extraction import fit_labeller, with_main_text
from stagelift.llm.fitting import in_fold
from stagelift.llm.jaccard_join import JaccardJoin
from stagelift.llm.language_id import fit_language_model, with_language
from stagelift.llm.licenses import with_licenses
from stagelift.llm.packing import pack
from stagelift.llm.spans import format_spans
from stagelift.llm.tokenizing import Encoder, tokenize_and_chunk
from stagelift.llm.toxicity import ToxicityModel, fit_toxicity_model, with_toxicity
from stagelift.sources.dataset import Dataset
from stagelift.sources.scratch import materialize

TOKENIZER_FILE = "word_bpe_49k.json"
MAX_SEQUENCE_LENGTH = 2048
EOD_TOKEN_ID = 0


def rank_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents with a ranker trained on ``labels.quality``. A score >= 0.7 is good."""
    dataset = Dataset(spark, folder)
    held_out = in_fold(4, 2)
    docs = dataset.read("documents")
    labels = dataset.read("labels").where(~held_out)
    ranker = quality_ranking.fit_ranker(
        docs, quality_ranking.preferences_from_labels(labels)
    )
    strengths = quality_ranking.with_strength(docs, ranker).select("doc_id", "strength")
    ranked = materialize(strengths, "strengths")
    drop_fraction = quality_ranking.estimate_drop_fraction(ranked, labels)
    return quality_ranking.threshold_at_quantile(
        ranked, drop_fraction, score_at_cut=0.7
    ).select(
        "doc_id", held_out.alias("held_out"), "score", _predict_label(0.7), "strength"
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each chunk's position in the packed training sequences and its token id checksum."""
    chunks = build_training_chunks(Dataset(spark, folder).read("documents"))
    return pack(chunks.drop("ids"), MAX_SEQUENCE_LENGTH)


def scan_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Return credential spans per document, with counts and a digest of high-confidence matches."""
    scanned = with_credentials(
        Dataset(spark, folder).read("documents").select("doc_id", "text")
    )
    scanned = scanned.withColumn("findings", get_full_match_spans(col("findings")))
    strong_kinds = [detector.kind for detector in DETECTORS if detector.strong]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    return scanned.select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_findings(*strong_kinds), "kind"), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings"), "kind").alias("spans"),
    )


def find_benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    dataset = Dataset(spark, folder)
    return with_overlap(dataset.read("documents"), dataset.read("benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents with a model trained on ``labels.toxic``. A score >= 0.5 is toxic."""
    dataset = Dataset(spark, folder)
    return with_toxicity(
        dataset.read("documents"), train_toxicity_model(dataset)
    ).select("doc_id", in_fold(5, 0).alias("held_out"), "score", _predict_label(0.5))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate and markup."""
    pages = Dataset(spark, folder).read("pages")
    return with_main_text(pages, fit_labeller(pages)).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on the ``lang`` column."""
    docs = Dataset(spark, folder).read("documents")
    held_out = in_fold(5, 0)
    return with_language(docs, fit_language_model(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def vote_on_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the quality rules. Documents that are under 50 words or mostly repeats always fail."""
    docs = Dataset(spark, folder).read("documents").select("doc_id", "text")
    stats_df = materialize(
        quality_rules.with_statistics(docs).drop("text"), "statistics"
    )
    base_failed = expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return quality_rules.classify_by_votes(
        stats_df, quality_rules.fit_vote_model(stats_df)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & col("accepted")).alias("kept"),
        "quality_probability",
        array_join("objections", ",").alias("objections"),
    )


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and links (3-word shingles, Jaccard >= 0.9)."""
    return JaccardJoin(width=3, threshold=0.9).groups(
        Dataset(spark, folder).read("documents")
    )


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences each document names or quotes, with their spans and maximum coverage."""
    matches = col("licenses")
    return with_licenses(Dataset(spark, folder).read("documents")).select(
        "doc_id",
        size(matches).cast("long").alias("n_matches"),
        array_join(array_sort(array_distinct(matches["license"])), ",").alias(
            "license_ids"
        ),
        coalesce(array_max(matches["coverage"]), lit(0.0)).alias("coverage"),
        format_spans(matches, "license").alias("spans"),
    )


def train_toxicity_model(dataset: Dataset) -> ToxicityModel:
    """Train on the dataset's documents and labels, holding out one of five folds."""
    return fit_toxicity_model(
        dataset.read("documents"), dataset.read("labels").where(~in_fold(5, 0))
    )


def build_training_chunks(docs: DataFrame) -> DataFrame:
    """Split documents into chunks of token ids and add a CRC-32 of each chunk's ids."""
    chunks = tokenize_and_chunk(
        docs, Encoder.load(TOKENIZER_FILE), MAX_SEQUENCE_LENGTH, EOD_TOKEN_ID
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def _predict_label(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")
