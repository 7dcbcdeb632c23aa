import numpy as np
import pyarrow as pa
import pytest

from stagelift.llm import decontamination
from stagelift.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    with_overlap,
)
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
)
from tests.support.compare import get_physical_plan

QUESTION = "What is the boiling point of water at sea level, in °C?"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, f"Again: {QUESTION}"),
    (2, "Éa b"),
    (3, None),
    (4, "?!"),
    (None, "nameless item"),
    *((100 + n, generate_prose(n, 25)) for n in range(6)),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"Café 😀 {QUESTION.upper()} End",
    "what-is_the  boiling\npoint of water at sea level",
    "what is the boiling point of water at sea",
    "level, Éa b Éa b, éa b, nameless item",
    "Éa",
    "b",
    f"{generate_prose(2, 25)} {generate_prose(50, 150_000)} {generate_prose(5, 25)} {generate_prose(0, 25)}",
]


@pytest.fixture(scope="module")
def benchmark_items(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize("max_index_bytes", [1 << 20, 500])
def test_overlap_matches_brute_force_with_single_or_sharded_index(
    spark, benchmark_items, max_index_bytes
):
    overlap_df = with_overlap(
        documents(spark, TEXTS), benchmark_items, max_index_bytes=max_index_bytes
    )
    rows = sorted(overlap_df.select("doc_id", "n_words", "n_hit", "item_ids").collect())
    assert [row[1:] for row in rows] == plain.find_overlaps(TEXTS, BENCHMARK_ITEMS)


def test_removes_contaminated_spans_or_documents(spark, benchmark_items):
    docs_df = documents(
        spark, [f"Café 😀 {QUESTION} End. Éa b", "clean", None], n_chars=[None] * 3
    )
    cleaned_df = remove_contaminated_spans(docs_df, benchmark_items)
    assert collect_by_doc_id(cleaned_df, "text") == ["Café 😀 ? End. ", "clean", None]
    assert collect_by_doc_id(cleaned_df, "n_chars") == ["14", "5", None]
    assert collect_by_doc_id(drop_contaminated(docs_df, benchmark_items), "text") == [
        "clean",
        None,
    ]
    assert "Exchange" not in get_physical_plan(cleaned_df)


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    def make_colliding_hashes(hashes, width):
        return np.zeros(max(len(hashes) - width + 1, 0), np.uint64)

    monkeypatch.setattr(decontamination, "window_hashes", make_colliding_hashes)
    items = pa.table({"item_id": ["1", "2"], "text": ["a b", "c d"]})
    span_type = pa.struct([("first_word", pa.int64()), ("n_words", pa.int64())])
    empty_matches = [
        pa.array([[]], pa.list_(element_type))
        for element_type in (span_type, pa.string())
    ]
    result = decontamination.BenchmarkIndex(items, 10).scan(
        pa.array(["a d c d b"]), *empty_matches
    )
    assert (result["n_hit"].tolist(), result["item_ids"].to_pylist()) == ([2], [["2"]])
