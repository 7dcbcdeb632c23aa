"""Expressions over spans: structs with a ``start`` and an exclusive ``end`` in code points."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    concat_ws,
    decode,
    encode,
    length,
    lit,
    size,
    substring,
    transform,
    when,
    zip_with,
)

# The decoder strips one leading byte order mark, so prepend one to keep each slice intact.
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span in ``text`` with ``replacement``. Spans must be sorted and disjoint.

    Slicing a string scans it from the start every time, so the text is encoded once as fixed-width
    UTF-32. This keeps the cost linear regardless of the number of spans.
    """
    starts = concat(array(lit(0).cast("long")), spans["end"])
    ends = concat(spans["start"], array(length(text).cast("long")))

    def join_segments(utf32: Column) -> Column:
        def decode_segment(start: Column, end: Column) -> Column:
            segment = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_BYTE_ORDER_MARK), segment), "UTF-32")

        return array_join(zip_with(starts, ends, decode_segment), replacement)

    replaced = transform(array(encode(text, "UTF-32")), join_segments)[0]
    return when(size(spans) > 0, replaced).otherwise(text)


def format_spans(spans: Column, label: str) -> Column:
    """Format spans as comma-separated ``label:start:end`` entries."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s[label], s["start"], s["end"])
    )
    return array_join(formatted, ",")


def refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from ``text`` if the DataFrame has an ``n_chars`` column."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
