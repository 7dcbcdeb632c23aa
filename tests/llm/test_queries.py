"""Validate the named queries on sample tables against reference results or held-out labels."""

import html
import math
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from stagelift.llm import queries
from stagelift.llm.tokenizing import Encoder
from tests.llm import plain
from tests.support.compare import collect_records, read_table_records

ALL_QUERIES = [
    queries.rank_quality,
    queries.pack_documents,
    queries.scan_credentials,
    queries.find_benchmark_overlap,
    queries.score_toxicity,
    queries.extract_main_text,
    queries.identify_languages,
    queries.vote_on_quality,
    queries.group_similar_documents,
    queries.scan_licenses,
]


@pytest.fixture(scope="module")
def docs(sample_dir):
    return sorted(
        read_table_records(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    )


@pytest.fixture
def run(spark, sample_dir, docs):
    """Return a function that runs a query and pairs each document's text with its result row."""

    def run_query(query):
        rows = collect_records(query(spark, sample_dir).orderBy("doc_id"))
        assert [row["doc_id"] for row in rows] == [doc["doc_id"] for doc in docs]
        return [(doc["text"], row) for doc, row in zip(docs, rows)]

    return run_query


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_empty_tables_return_no_rows(spark, make_corpus, query):
    assert query(spark, make_corpus()).collect() == []


@pytest.mark.parametrize(
    "query, label, folds, fold, threshold",
    [
        (queries.rank_quality, "quality", 4, 2, 0.7),
        (queries.score_toxicity, "toxic", 5, 0, 0.5),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, make_corpus, docs, run, query, label, folds, fold, threshold
):
    rows_by_id = {row["doc_id"]: row for _, row in run(query)}
    for doc_id, row in rows_by_id.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (
            row["score"] >= threshold
        )
    label_rows = read_table_records(sample_dir, "labels")
    held_out = [
        record for record in label_rows if rows_by_id[record["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [
                rows_by_id[record["doc_id"]]["predicted"] == record[label]
                for record in held_out
            ]
        )
        > 0.97
    )

    for record in held_out:
        record[label] = 1 - record[label]
    input_docs = [{"doc_id": doc["doc_id"], "text": doc["text"]} for doc in docs]
    rerun_rows = collect_records(
        query(spark, make_corpus(documents=input_docs, labels=label_rows))
    )
    assert {row["doc_id"]: row for row in rerun_rows} == rows_by_id


def test_predicts_held_out_languages(docs, run):
    rows = [row for _, row in run(queries.identify_languages)]
    correct = [
        row["lang_pred"] == doc["lang"]
        for doc, row in zip(docs, rows)
        if row["held_out"]
    ]
    assert len(correct) > 150 and np.mean(correct) > 0.98


def test_packing_matches_tokenizer_and_minimizes_sequence_count(
    spark, sample_dir, docs
):
    tokenizer = Tokenizer.from_str(Encoder.load(queries.TOKENIZER_FILE).definition)
    expected = []
    for doc in docs:
        ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 0], "<u4"
        )
        for index, chunk in enumerate(np.split(ids, range(2048, len(ids), 2048))):
            expected.append(
                (doc["doc_id"], index, 2048 * index, len(chunk), zlib.crc32(chunk))
            )
    rows = queries.pack_documents(spark, sample_dir).collect()
    assert sorted(row[:5] for row in rows) == expected
    assert max(row.offset + row.length for row in rows) <= 2048
    assert len({row.sequence_id for row in rows}) == math.ceil(
        sum(r.length for r in rows) / 2048
    )


def test_credential_digests(run):
    for text, row in run(queries.scan_credentials):
        spans = plain.find_strong_credentials(text, whole=True)
        assert row["base_sha256"] == plain.sha256(
            ",".join("%s:%d:%d" % span for span in spans)
        )
        assert row["n_hex"] == sum(kind == "hex" for kind, _, _ in spans)
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(spans)


def test_benchmark_overlap(sample_dir, run):
    texts, rows = zip(*run(queries.find_benchmark_overlap))
    items = [
        tuple(item.values()) for item in read_table_records(sample_dir, "benchmark")
    ]
    assert [tuple(row.values())[1:] for row in rows] == [
        (word_count, hit_count, len(ids), plain.sha256(",".join(ids)), hit_count > 0)
        for word_count, hit_count, ids in plain.find_overlaps(texts, items)
    ]


def test_quality_rule_counts_are_exact_and_predictions_match_labels(sample_dir, run):
    quality_by_id = {
        record["doc_id"]: record["quality"]
        for record in read_table_records(sample_dir, "labels")
    }
    agreements = []
    for text, row in run(queries.vote_on_quality):
        assert plain.compute_text_statistics(text).items() <= row.items()
        if row["n_words"] < 50 or 2 * row["n_repeat_words"] > row["n_words"]:
            assert row["base_failed"] and not row["kept"]
        elif row["doc_id"] in quality_by_id:
            agreements.append(row["kept"] == quality_by_id[row["doc_id"]])
    assert np.mean(agreements) > 0.99


def test_similar_documents(run):
    texts, rows = zip(*run(queries.group_similar_documents))
    assert [tuple(row.values())[:4] for row in rows] == plain.groups(texts, 3, "0.9")


def test_license_notices(run):
    notices = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "MIT": "Released under the MIT License",
    }
    for text, row in run(queries.scan_licenses):
        assert all(
            name in row["license_ids"] for name in notices if notices[name] in text
        )
        assert not row["n_matches"] or re.search("licen|rights", text, re.IGNORECASE)


def test_extracts_main_text_from_article_element(spark, sample_dir):
    expected = []
    for page in read_table_records(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(queries.extract_main_text(spark, sample_dir).collect()) == sorted(
        expected
    )
