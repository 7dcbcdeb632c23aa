import time

from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, sequence, struct, transform

from stagelift.llm.spans import replace_spans
from tests.llm.corpus import collect_by_doc_id, documents


def replace_every_third(spark, texts: list) -> list:
    end_offsets = F.filter(sequence(lit(0), length("text")), lambda end: end % 3 == 1)
    spans = transform(
        end_offsets, lambda end: struct((end - 1).alias("start"), end.alias("end"))
    )
    replaced = replace_spans(col("text"), spans, "<>")
    return collect_by_doc_id(
        documents(spark, texts).withColumn("text", replaced), "text"
    )


def test_replace_spans_uses_code_point_offsets_and_preserves_other_text(spark):
    texts = [None, "", "a", "abcd", "😀é日😀\x00😀", "a\ufeffbc\ufffe\ufeff"]
    expected = [None, "", "<>", "<>bc<>", "<>é日<>\x00😀", "<>\ufeffb<>\ufffe\ufeff"]
    assert replace_every_third(spark, texts) == expected


def test_replace_spans_does_not_rescan_long_text_per_span(spark):
    start_time = time.monotonic()
    assert replace_every_third(spark, ["xé " * 300_000]) == ["<>é " * 300_000]
    assert time.monotonic() - start_time < 60
