"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from tokenizers import Tokenizer

from stagelift.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
)
from stagelift.llm.columns import sanitize_utf8
from stagelift.llm.tasks import create_text_udf
from stagelift.llm.words import (
    to_python_strings,
    hash_strings,
    utf8_to_strings,
    strings_to_utf8,
)

# Token ids are packed contiguously into a binary column using this dtype.
TOKEN_DTYPE = np.dtype("<u4")

_CACHE_SLOTS, _IDS_PER_SLOT = 1_300_000, 8
_CHUNK_TYPE = pa.struct(
    [
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
    ]
)
_CHUNKS_SCHEMA = (
    "pieces array<struct<piece: int, start: long, length: long, ids: binary>>"
)

# Covers every ASCII character before, between and after uppercase and lowercase letters.
_PROBE_TEXTS = [f" The{c} it{c}s\n\nOF{c}{c}a1 {c}é{c}  " for c in map(chr, range(128))]


@dataclass(frozen=True)
class Encoder:
    """Wrapper around a ``tokenizers`` tokenizer, built from its JSON definition.

    Many tokenizers ignore case and whitespace, and split at the end of each run of letters. If a
    probe confirms this, each distinct word is encoded once and cached, which is about 10x faster.
    """

    definition: str

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> "Encoder":
        """Load the tokenizer file ``name`` from ``directory`` (default: ``$TOKENIZER_DIR``)."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text, without adding special tokens."""
        py_texts = to_python_strings(texts)
        if not self.works_by_word:
            return self._encode_whole(py_texts)
        encoded = self._encode_by_word(texts)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        for row_idx, text in enumerate(py_texts):
            if any(token in text for token in added_tokens):
                [encoded[row_idx]] = self._encode_whole([text])
        return encoded

    @cached_property
    def works_by_word(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probes_match = self._encode_by_word(
            pa.array(_PROBE_TEXTS)
        ) == self._encode_whole(_PROBE_TEXTS)
        return probes_match and not any(token.normalized for token in added_tokens)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> "_WordCache":
        return _WordCache()

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        return [
            np.array(encoding.ids, TOKEN_DTYPE).tobytes()
            for batch in batched(texts, 256)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]

    def _encode_by_word(self, texts: pa.Array) -> list[bytes]:
        words, word_offsets = _pretokenize(texts)
        ids = self._cache.ids_of(words.dictionary, self._encode_whole).take(
            words.indices
        )
        _, offsets_buffer, data_buffer = ids.buffers()
        byte_offsets = np.frombuffer(offsets_buffer, np.int64)[word_offsets].tolist()
        return [
            data_buffer[start:end].to_pybytes() for start, end in pairwise(byte_offsets)
        ]

    def __reduce__(self):
        return Encoder, (self.definition,)


def tokenize_and_chunk(
    docs: DataFrame, encoder: Encoder, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into chunks of up to ``max_length`` tokens.

    Each output row has the ``doc_id``, the zero-based chunk index ``piece``, the token offset
    ``start``, the ``length`` and the packed ``ids`` (see ``TOKEN_DTYPE``). Only a document's last
    chunk can be shorter than ``max_length``. A null or empty text yields one chunk containing only
    ``eos_id``. Other columns are dropped.
    """
    if max_length < 1:
        raise ValueError("A sequence holds at least one token")
    chunk_udf = create_text_udf(
        docs.sparkSession, _TokenChunker(encoder, max_length, eos_id), _CHUNKS_SCHEMA
    )
    return docs.select("doc_id", inline(chunk_udf(sanitize_utf8())["pieces"]))


@dataclass(frozen=True)
class _TokenChunker:
    encoder: Encoder
    capacity: int
    end_id: int

    def __call__(self, texts: pa.Array) -> dict[str, pa.Array]:
        eos_bytes = np.array([self.end_id], TOKEN_DTYPE).tobytes()
        row_indices = []
        chunks = []
        for row_idx, encoded in enumerate(self.encoder.encode(texts)):
            ids = np.frombuffer(encoded + eos_bytes, TOKEN_DTYPE)
            for chunk_idx, start in enumerate(range(0, len(ids), self.capacity)):
                chunk = ids[start : start + self.capacity]
                row_indices.append(row_idx)
                chunks.append((chunk_idx, start, len(chunk), chunk.tobytes()))
        return {
            "pieces": to_list_array(
                pa.array(chunks, _CHUNK_TYPE), row_indices, len(texts)
            )
        }


class _WordCache:
    """Direct-mapped cache of token ids, keyed by 64-bit word hash. Uses about 50 MB."""

    def __init__(self):
        self._hashes = np.zeros(_CACHE_SLOTS, np.uint64)
        self._sizes = np.zeros(_CACHE_SLOTS, np.uint8)
        self._ids = np.zeros(_CACHE_SLOTS * _IDS_PER_SLOT, TOKEN_DTYPE)

    def ids_of(
        self, words: pa.Array, encode: Callable[[list[str]], list[bytes]]
    ) -> pa.Array:
        """Return token ids for distinct ``words``. Misses are encoded and evict older entries."""
        hashes = hash_strings(words)
        slots = (hashes % _CACHE_SLOTS).view(np.int64)
        is_hit = self._hashes[slots] == hashes
        encoded = encode(to_python_strings(words.filter(~is_hit)))
        sizes = self._sizes[slots].astype(np.int64)
        sizes[~is_hit] = [len(ids) // TOKEN_DTYPE.itemsize for ids in encoded]
        cache_indices = concat_ranges(slots * _IDS_PER_SLOT, sizes)
        ids = self._ids.take(cache_indices, mode="clip")
        ids[np.repeat(~is_hit, sizes)] = np.frombuffer(b"".join(encoded), TOKEN_DTYPE)

        should_cache = ~is_hit & (sizes <= _IDS_PER_SLOT)
        self._hashes[slots[should_cache]] = hashes[should_cache]
        should_cache &= self._hashes[slots] == hashes
        self._sizes[slots[should_cache]] = sizes[should_cache]
        write_mask = np.repeat(should_cache, sizes)
        self._ids[cache_indices[write_mask]] = ids[write_mask]
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(sizes) * TOKEN_DTYPE.itemsize),
            pa.py_buffer(ids),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(words), buffers)


def _pretokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into words, returning the dictionary-encoded words and per-text offsets.

    Splits on spaces and newlines, and wherever an ASCII non-letter follows a letter. ASCII letters
    are lowercased unless followed by a non-ASCII character, which may be a combining accent.
    """
    utf8, text_offsets = strings_to_utf8(texts)
    is_letter = (utf8 | 0x20) - np.uint8(ord("a")) < 26
    is_unaccented = is_letter & np.append(utf8[1:] < 128, True)
    split_points = np.flatnonzero(is_unaccented[:-1] & ~is_letter[1:]) + 1
    in_word = (utf8 != ord(" ")) & (utf8 != ord("\n"))
    starts, ends = find_runs(in_word, np.concatenate((text_offsets, split_points)))
    lowercased = utf8 | is_unaccented.view(np.uint8) * np.uint8(0x20)
    words = utf8_to_strings(lowercased[in_word], sizes_to_offsets(ends - starts))
    return words.dictionary_encode(), np.searchsorted(starts, text_offsets)
