"""Vectorized word tokenization over the UTF-8 bytes of a batch of texts.

Words are dictionary-encoded per batch, so the cost of per-word operations scales with vocabulary
size rather than text length.
"""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa

from stagelift.llm.arrays import (
    sizes_to_offsets,
    mix64,
    factorize,
    offsets_to_segment_ids,
    concat_ranges,
    find_runs,
    segment_sums,
)

ASCII_WHITESPACE = " \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def is_not_space(character: str) -> bool:
    return character not in ASCII_WHITESPACE


def strings_to_utf8(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of ``strings``, which must have no nulls."""
    strings = strings.cast(pa.large_string())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[strings.offset :][
        : len(strings) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def utf8_to_strings(utf8: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. Inverse of :func:`strings_to_utf8`."""
    buffers = pa.py_buffer(offsets), pa.py_buffer(utf8)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def to_python_strings(strings: pa.Array) -> list[str]:
    """Convert to a list like ``to_pylist``, without creating an Arrow scalar per value."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def is_char_start(utf8: np.ndarray) -> np.ndarray:
    return utf8 & 0xC0 != 0x80


def classify_bytes(utf8: np.ndarray, classify_char: Callable[[str], int]) -> np.ndarray:
    """Label each byte with the uint8 class that ``classify_char`` assigns to its character."""
    ascii_table = bytes(classify_char(chr(point)) for point in range(128)).ljust(
        256, b"\0"
    )
    classes = np.frombuffer(bytearray(utf8).translate(ascii_table), np.uint8)
    non_ascii = np.flatnonzero(utf8 >= 128)
    codes, unique_points = factorize(code_points(utf8[non_ascii].tobytes().decode()))
    non_ascii_classes = np.array(
        [classify_char(chr(point)) for point in unique_points], np.uint8
    )[codes]
    classes[non_ascii] = non_ascii_classes[
        np.cumsum(is_char_start(utf8[non_ascii])) - 1
    ]
    return classes


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across machines."""
    utf8, offsets = strings_to_utf8(strings)
    return _hash_byte_ranges(utf8, offsets[:-1], np.diff(offsets))


def _hash_byte_ranges(
    utf8: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Hash each byte range in 8-byte blocks. Most words fit in the first block."""
    blocks = np.ndarray(len(utf8) + 1, "<u8", np.pad(utf8, (0, 8)), strides=1)

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            blocks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        ) + remaining.view(np.uint64)

    hashes = hash_blocks(starts, sizes)
    long_indices = np.flatnonzero(sizes > 8)
    extra_blocks = (sizes[long_indices] - 1) // 8
    range_ids = np.repeat(long_indices, extra_blocks)
    consumed = 8 * concat_ranges(1, extra_blocks)
    hashes[long_indices] += segment_sums(
        mix64(hash_blocks(starts[range_ids] + consumed, sizes[range_ids] - consumed)),
        sizes_to_offsets(extra_blocks),
    )
    return mix64(hashes)


class TokenizedBatch:
    """A batch of texts split into words (maximal runs of word characters), in order.

    Word ``n`` is ``vocabulary[codes[n]]``, and ``bounds`` holds the word offsets of each text.
    """

    def __init__(
        self, texts: pa.Array, is_word_character: Callable[[str], bool] = is_not_space
    ):
        self._utf8, self._text_bounds = strings_to_utf8(texts)
        self._inside = classify_bytes(self._utf8, is_word_character).view(bool)
        self._starts, self._ends = find_runs(self._inside, self._text_bounds)
        self.bounds = np.searchsorted(self._starts, self._text_bounds)

    @cached_property
    def strings(self) -> pa.Array:
        return utf8_to_strings(
            self._utf8[self._inside], sizes_to_offsets(self._ends - self._starts)
        )

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.strings.dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        return self._encoded.dictionary

    @cached_property
    def codes(self) -> np.ndarray:
        return self._encoded.indices.to_numpy().astype(np.int64)

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of the text that each word belongs to."""
        return offsets_to_segment_ids(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        return _hash_byte_ranges(self._utf8, self._starts, self._ends - self._starts)

    @cached_property
    def echoes(self) -> np.ndarray:
        """A mask of words that duplicate the previous word in the same text."""
        return (np.diff(self.codes, prepend=-1) == 0) & (
            np.diff(self.owners, prepend=-1) == 0
        )

    def fit(self, first_indices: np.ndarray, width: int) -> np.ndarray:
        """Check whether each ``width``-word window from ``first_indices`` stays within one text."""
        return first_indices + width <= self.bounds[self.owners[first_indices] + 1]

    def spans(self, first_indices, last_indices) -> tuple[np.ndarray, np.ndarray]:
        """Convert inclusive word ranges to start and end code point offsets within their texts."""
        text_starts = self._characters_before(
            self._text_bounds[self.owners[first_indices]]
        )
        return (
            self._characters_before(self._starts[first_indices]) - text_starts,
            self._characters_before(self._ends[last_indices]) - text_starts,
        )

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(~is_char_start(self._utf8))

    def _characters_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(self._continuation_bytes, byte_offsets)
