"""NumPy helpers for ragged arrays: many short segments stored contiguously in one flat array.

``offsets`` defines the boundaries: segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def sizes_to_offsets(sizes) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment. For boolean input, count the true values."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of true runs in ``mask``, split at segment boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Several times faster than ``np.unique`` on hashes."""
    ordered = np.sort(values)
    return np.concatenate((ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]))


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``, returning integer codes and the unique values they index."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_numpy()


def to_list_array(values, segment_ids: np.ndarray, num_segments: int) -> pa.ListArray:
    """Group ``values`` into ``num_segments`` Arrow lists. Input must be sorted by segment id."""
    offsets = np.searchsorted(segment_ids, np.arange(num_segments + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uint64 with SplitMix64. Distinct inputs never collide."""
    hashes = values.astype(np.uint64)
    hashes += np.uint64(_GOLDEN_GAMMA)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    return hashes ^ (hashes >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash for each sliding window of ``width`` hashes, indexed by start position."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, width):
        combined *= np.uint64(_GOLDEN_GAMMA)
        combined += hashes[offset : offset + num_windows]
    return combined


class HashIndex:
    """Static index of 64-bit hashes. A bitmap filters out most misses before the binary search."""

    def __init__(self, hashes: np.ndarray):
        self._entries = np.argsort(hashes, kind="stable")
        self._hashes = hashes[self._entries]
        prefix_bits = min(max(len(hashes).bit_length() + 5, 16), 26)
        self._shift = np.uint64(64 - prefix_bits)
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[hashes >> self._shift] = True

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's position in ``queries`` (ascending) and in the indexed hashes."""
        candidates = np.flatnonzero(
            self._occupied[(queries >> self._shift).view(np.int64)]
        )
        starts = np.searchsorted(self._hashes, queries[candidates])
        counts = np.searchsorted(self._hashes, queries[candidates], "right") - starts
        return (
            np.repeat(candidates, counts),
            self._entries[concat_ranges(starts, counts)],
        )
