import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from stagelift.sources.scratch import materialize
from tests.llm.corpus import apply_word_edits, generate_prose

TOXIC_DOC_IDS = set(range(0, 60, 4)) | {100}
COPIES, LEAK, SECRET = {101, 102}, 103, 104


@pytest.fixture(scope="module")
def folder(make_corpus):
    texts = {
        n: generate_prose(n, 150) + " Idiot. Scum. Loser." * (n in TOXIC_DOC_IDS)
        for n in [*range(60), 100]
    }
    texts |= {
        101: texts[1],
        102: apply_word_edits(texts[2], 2, 0),
        LEAK: f"{generate_prose(LEAK)} {generate_prose(900, 20)}",
        # Dummy password, not a real credential.
        SECRET: "The password = made-up-1 is here.",
        105: None,
        106: "",
        107: generate_prose(107, 30_000),
        None: generate_prose(108),
    }
    docs = [
        {"doc_id": n, "text": text, "n_chars": len(text or "")}
        for n, text in texts.items()
    ]
    return make_corpus(
        documents=docs + docs[3:4],
        labels=[{"doc_id": n, "toxic": int(n in TOXIC_DOC_IDS)} for n in range(60)],
        benchmark=[{"item_id": 0, "text": generate_prose(900, 20)}],
    )


def test_each_stage_affects_only_its_target_documents(spark, folder):
    conflicting_columns = {
        name: lit(1) for name in "score component_id overlap findings piece".split()
    }
    docs_df = spark.read.parquet(f"{folder}/documents.parquet").withColumns(
        conflicting_columns
    )
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, [TOXIC_DOC_IDS, COPIES, {LEAK}, {SECRET}]
    ):
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, folder), name)
        assert docs_df.dtypes == input_df.dtypes
        assert {
            row.doc_id for row in set(input_df.collect()) - set(docs_df.collect())
        } == expected_ids

    redacted_row = docs_df.where(col("doc_id") == SECRET).first()
    assert (redacted_row.text, redacted_row.n_chars) == (
        "The password = [REDACTED] is here.",
        34,
    )
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, folder)
    assert packed_df.where("piece = 0").count() == docs_df.distinct().count() == 50


def test_end_to_end_run_packs_each_retained_document_once(spark, folder):
    packed_doc_ids = [
        row.doc_id
        for row in corpus_pipeline.run(spark, folder).where("piece = 0").collect()
    ]
    assert len(packed_doc_ids) == 50
    assert (
        set(packed_doc_ids) == {*range(60), SECRET, 105, 106, 107, None} - TOXIC_DOC_IDS
    )


def test_empty_corpus_produces_empty_output(spark, make_corpus):
    assert corpus_pipeline.run(spark, make_corpus()).isEmpty()
