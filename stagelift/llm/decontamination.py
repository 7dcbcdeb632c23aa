"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams (windows) are hashed into a broadcast index. Every window of every
document is looked up in the index, and each hit is verified word by word, so the result is exact.
The documents are never shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)

from stagelift.llm.arrays import (
    HashIndex,
    to_list_array,
    factorize,
    concat_ranges,
    find_runs,
    sorted_distinct,
    segment_sums,
    window_hashes,
)
from stagelift.llm.columns import sanitize_utf8, unique_column_name, with_struct_fields
from stagelift.llm.spans import replace_spans, refresh_n_chars
from stagelift.llm.tasks import create_text_udf
from stagelift.llm.words import TokenizedBatch
from stagelift.sources.scratch import discard, materialize

# Bytes of benchmark text per broadcast. The index uses about ten times as much memory.
MAX_INDEX_BYTES = 8 << 20

_BUCKETS = 1 << 16
_SPAN_FIELDS = ["start", "end", "first_word", "n_words"]
_SPANS_SCHEMA = f"array<struct<{', '.join(f'{name}: long' for name in _SPAN_FIELDS)}>>"
_OVERLAP_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_SCHEMA}"
)


def with_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 10,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Add each text's overlap with ``benchmark``, a DataFrame of ``item_id`` and ``text``.

    A window is ``window_size`` consecutive words of an item, or the whole item if it is shorter.
    Adds ``n_words``; ``n_hit``, the number of words covered by a matching window; ``spans``, the
    contiguous runs of those words; and ``item_ids``, the distinct matching IDs as sorted strings.

    Texts and items without words never match. Items with a null ID match but are not listed.
    A benchmark over ``max_index_bytes`` is split into chunks, with one pass over ``docs`` each.
    """
    scanned_df, overlap_col = _scan_overlap(
        docs, benchmark, window_size, max_index_bytes
    )
    return with_struct_fields(scanned_df, col(overlap_col)).drop(overlap_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10
) -> DataFrame:
    """Drop rows where :func:`with_overlap` finds a hit. Rows with null text are kept."""
    scanned_df, overlap_col = _scan_overlap(
        docs, benchmark, window_size, MAX_INDEX_BYTES
    )
    return scanned_df.where(col(overlap_col)["n_hit"] == 0).drop(overlap_col)


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10
) -> DataFrame:
    """Return all rows with the spans from :func:`with_overlap` removed. Null texts stay null."""
    scanned_df, overlap_col = _scan_overlap(
        docs, benchmark, window_size, MAX_INDEX_BYTES
    )
    cleaned_text = replace_spans(make_valid_utf8("text"), col(overlap_col)["spans"], "")
    return refresh_n_chars(
        scanned_df.withColumn("text", cleaned_text).drop(overlap_col)
    )


class BenchmarkIndex:
    """A lookup index over the word windows of a set of benchmark items."""

    def __init__(self, items: pa.Table, window_size: int):
        self._item_ids = items["item_id"].combine_chunks()
        words = _tokenize_normalised(items["text"].combine_chunks())
        widths = np.minimum(words.counts, window_size)
        self._windows = [
            _WindowIndex(words, width, widths == width)
            for width in np.unique(widths[widths > 0])
        ]

    def scan(self, texts: pa.Array, spans: pa.Array, item_ids: pa.Array) -> dict:
        """Compute each text's overlap, merging ``spans`` and ``item_ids`` from earlier passes."""
        words = _tokenize_normalised(texts)
        hit_mask = np.zeros(len(words.owners), bool)
        first_words, sizes = (
            spans.flatten().field(name).to_numpy() for name in _SPAN_FIELDS[2:]
        )
        hit_mask[
            concat_ranges(
                words.bounds[_list_parent_indices(spans)] + first_words, sizes
            )
        ] = True
        matches = [
            pa.table(
                {"owner": _list_parent_indices(item_ids), "item_id": item_ids.flatten()}
            )
        ]

        for index in self._windows:
            positions, window_ids = index.occurrences(words)
            hit_mask[positions[:, None] + np.arange(index.width)] = True
            doc_indices, item_indices = index.items(words.owners[positions], window_ids)
            matches.append(
                pa.table(
                    {"owner": doc_indices, "item_id": self._item_ids.take(item_indices)}
                )
            )

        return {
            "n_words": words.counts,
            "n_hit": segment_sums(hit_mask, words.bounds),
            "item_ids": _collect_distinct_item_ids(
                pa.concat_tables(matches), len(texts)
            ),
            "spans": _hits_to_spans(hit_mask, words),
        }


class _WindowIndex:
    """An inverted index from distinct windows of one width to the items that contain them."""

    def __init__(self, words: TokenizedBatch, width: int, item_mask: np.ndarray):
        self.width = width
        self._vocabulary = words.vocabulary
        self._codes = words.codes
        positions = np.flatnonzero(item_mask[words.owners])
        positions = positions[words.fit(positions, width)]
        window_ids = np.zeros(len(positions), np.int64)
        for offset in range(width):
            window_ids, _ = factorize(
                window_ids * len(words.codes) + words.codes[positions + offset]
            )
        self._firsts = positions[np.unique(window_ids, return_index=True)[1]]
        self._index = HashIndex(window_hashes(words.hashes, width)[self._firsts])
        sorted_window_ids, self._items = _distinct_pairs(
            window_ids, words.owners[positions]
        )
        self._item_bounds = np.searchsorted(
            sorted_window_ids, np.arange(len(self._firsts) + 1)
        )

    def occurrences(self, words: TokenizedBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word position and window ID of each verified match."""
        positions, window_ids = self._index.find(
            window_hashes(words.hashes, self.width)
        )
        is_match = words.fit(positions, self.width)
        for offset in range(self.width):
            positions = positions[is_match]
            window_ids = window_ids[is_match]
            expected = self._vocabulary.take(
                self._codes[self._firsts[window_ids] + offset]
            )
            is_match = pc.equal(
                words.strings.take(positions + offset), expected
            ).to_numpy(False)
        return positions[is_match], window_ids[is_match]

    def items(
        self, doc_indices: np.ndarray, window_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map (document, window) pairs to distinct (document, item) pairs."""
        doc_indices, window_ids = _distinct_pairs(doc_indices, window_ids)
        starts = self._item_bounds[window_ids]
        sizes = self._item_bounds[window_ids + 1] - starts
        return _distinct_pairs(
            np.repeat(doc_indices, sizes), self._items[concat_ranges(starts, sizes)]
        )


def _scan_overlap(
    docs: DataFrame, benchmark: DataFrame, window_size: int, max_index_bytes: int
) -> tuple[DataFrame, str]:
    """Return ``docs`` with an added overlap column, and the name of that column."""
    if window_size < 1:
        raise ValueError("A window has at least one word")
    overlap_col = unique_column_name(docs, "overlap")
    materialized = []
    prev_overlap = array().cast(_SPANS_SCHEMA), array().cast("array<string>")
    for chunk_idx, items in enumerate(
        _iter_benchmark_chunks(benchmark, max_index_bytes)
    ):
        if chunk_idx:
            # Materialize to force a stage boundary, so no task holds two indexes at once.
            docs = materialize(docs, "scanned")
            discard(*materialized)
            materialized = [docs]
            prev_overlap = (col(overlap_col)["spans"], col(overlap_col)["item_ids"])
        scan_udf = create_text_udf(
            docs.sparkSession, BenchmarkIndex(items, window_size).scan, _OVERLAP_SCHEMA
        )
        docs = docs.withColumn(overlap_col, scan_udf(sanitize_utf8(), *prev_overlap))
    return docs, overlap_col


def _iter_benchmark_chunks(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Deduplicate and measure the items, then yield chunks of about ``max_bytes`` of text."""
    items_df = benchmark.select(
        col("item_id").cast("string"), sanitize_utf8().alias("text")
    ).distinct()
    bucket = pmod(xxhash64("item_id", "text"), lit(_BUCKETS))
    bucket_stats = (
        items_df.groupBy(bucket).agg(F.sum(octet_length("text") + 1)).toArrow()
    )
    sizes = np.bincount(
        bucket_stats[0].to_numpy(), bucket_stats[1].to_numpy(), _BUCKETS
    )
    chunk_ids = (np.cumsum(sizes) - sizes) // max_bytes
    for chunk_id in np.unique(np.append(chunk_ids[sizes > 0], 0)):
        buckets = np.flatnonzero(chunk_ids == chunk_id)
        yield items_df.where(
            bucket.between(int(buckets[0]), int(buckets[-1]))
        ).toArrow()


def _tokenize_normalised(texts: pa.Array) -> TokenizedBatch:
    return TokenizedBatch(
        pc.ascii_lower(texts), lambda c: c.isalnum() or not c.isascii()
    )


def _distinct_pairs(
    firsts: np.ndarray, seconds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(sorted_distinct(firsts << 32 | seconds), 1 << 32)


def _list_parent_indices(lists: pa.Array) -> np.ndarray:
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def _collect_distinct_item_ids(matches: pa.Table, count: int) -> pa.Array:
    distinct = (
        matches.drop_null()
        .group_by(matches.column_names, use_threads=False)
        .aggregate([])
    )
    ordered = distinct.sort_by([(name, "ascending") for name in matches.column_names])
    return to_list_array(
        ordered["item_id"].combine_chunks(), ordered["owner"].to_numpy(), count
    )


def _hits_to_spans(hit_mask: np.ndarray, words: TokenizedBatch) -> pa.Array:
    starts, ends = find_runs(hit_mask, words.bounds)
    doc_indices = words.owners[starts]
    fields = [
        *words.spans(starts, ends - 1),
        starts - words.bounds[doc_indices],
        ends - starts,
    ]
    return to_list_array(
        pa.StructArray.from_arrays(fields, _SPAN_FIELDS), doc_indices, len(words.counts)
    )
