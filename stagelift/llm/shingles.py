"""Shingle (word n-gram) sets for documents, and a global rarest-first shingle ordering.

Text is split on ASCII whitespace, and only ASCII letters are lowercased. A shingle is identified
by 56 bits of its hash.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stagelift.llm.arrays import mix64, sorted_distinct, window_hashes
from stagelift.llm.columns import sanitize_utf8
from stagelift.llm.tasks import map_slices
from stagelift.llm.words import TokenizedBatch

_STRIPES = 256

# Aim for about 16 shingles of stored text per counter, capped at 64 MB of counters per task.
_BYTES_PER_COUNTER, _MOST_DEFAULT_BITS = 64, 24


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted shingles: one if under ``width`` words, none if it has no words."""
    words = TokenizedBatch(pc.ascii_lower(texts))
    shingles = mix64(window_hashes(words.hashes, width))
    return [
        (
            sorted_distinct(shingles[start : end - width + 1])
            if end - start >= width
            else mix64(window_hashes(words.hashes[start:end], end - start))
        )
        for start, end in pairwise(words.bounds.tolist())
    ]


@dataclass(frozen=True)
class ShingleOrder:
    """Orders shingles by approximate document frequency (counted per hash prefix), then by hash.

    Any ordering gives correct results. This one keeps common shingles out of a set's prefix: a
    shingle is detectable once its document frequency exceeds the square root of a typical counter.
    The number of counters must therefore grow with the corpus to limit spurious candidate pairs.
    """

    levels: np.ndarray

    @classmethod
    def count(
        cls, docs: DataFrame, width: int, bits: int | None = None
    ) -> "ShingleOrder":
        """Count the shingles of ``docs`` in ``2 ** bits`` counters, by default sized to the input."""
        bits = bits or _default_hash_bits(docs)
        if not 8 <= bits <= 28:
            raise ValueError("The counters are addressed by 8 to 28 bits")
        schema = "stripe long, counts binary"
        count_fn = partial(_count_partition, width, bits)
        partial_counts = map_slices(
            docs.select(sanitize_utf8().alias("text")), count_fn, schema
        )
        stripes = (
            partial_counts.groupBy("stripe")
            .applyInArrow(_merge_stripes, schema)
            .collect()
        )
        levels = np.zeros((_STRIPES, (1 << bits) // _STRIPES), np.uint8)
        if stripes:
            # Hashing gives all stripes a similar distribution, so reuse one stripe's quantiles.
            quantiles = np.quantile(
                _decompress_counts(min(stripes).counts), np.arange(1, 256) / 256
            )
            for stripe, blob in stripes:
                levels[stripe] = np.searchsorted(quantiles, _decompress_counts(blob))
        return cls(levels.ravel())

    def arrange(self, shingles: np.ndarray) -> np.ndarray:
        """Return sorted, distinct shingle keys with the frequency level as the high byte."""
        buckets = shingles >> np.uint64(65 - len(self.levels).bit_length())
        levels = self.levels[buckets.view(np.int64)].astype(np.uint64)
        return sorted_distinct(levels << np.uint64(56) | shingles >> np.uint64(8))


def _default_hash_bits(docs: DataFrame) -> int:
    size_bytes = docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return min(
        max((size_bytes // _BYTES_PER_COUNTER).bit_length(), 12), _MOST_DEFAULT_BITS
    )


def _count_partition(
    width: int, bits: int, slices: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    counts = np.zeros(1 << bits, np.uint32)
    for batch in slices:
        shingles = np.concatenate(shingle_sets(batch["text"], width))
        np.add.at(
            counts, (shingles >> np.uint64(64 - bits)).view(np.int64), np.uint32(1)
        )
    stripes = counts.reshape(_STRIPES, -1)
    nonempty = np.flatnonzero(stripes.any(axis=1))
    yield {
        "stripe": nonempty,
        "counts": [_compress_counts(stripes[stripe]) for stripe in nonempty],
    }


def _merge_stripes(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = sum(
        _decompress_counts(blob)
        for batch in batches
        for blob in batch["counts"].to_pylist()
    )
    yield pa.record_batch(
        {"stripe": [key[0].as_py()], "counts": [_compress_counts(total)]}
    )


def _compress_counts(counts: np.ndarray) -> bytes:
    """Compress counts in the smallest dtype that fits, prefixed with the dtype's character code."""
    dtype = np.min_scalar_type(counts.max())
    return dtype.char.encode() + zlib.compress(counts.astype(dtype).tobytes(), 1)


def _decompress_counts(blob: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(blob[1:]), chr(blob[0])).astype(np.int64)
