"""Prune dissimilar sets with signatures of 1-2 bits per shingle before shuffling their shingles.

Each shingle flips one bit of its set's *parity signature*. The Hamming distance between two
signatures is therefore a lower bound on the size of the sets' symmetric difference, so the filter
has no false negatives (Sandes, Teodoro and Melo, 2017).
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np


def compute_parity_signature(shingles: np.ndarray, threshold: Fraction) -> bytes:
    """Return the parity bitmap of a shingle set.

    Its width is a power of two, at least four times the symmetric difference allowed for a similar
    set of the same size.
    """
    max_difference = int(2 * len(shingles) * (1 - threshold) / (1 + threshold))
    num_bits = max(64, 4 << max_difference.bit_length())
    flip_counts = np.bincount(
        (shingles & np.uint64(num_bits - 1)).view(np.int64), minlength=num_bits
    )
    return np.packbits(flip_counts & 1, bitorder="little").tobytes()


def find_candidate_groups(
    sizes: Sequence[int], signatures: Sequence[bytes], threshold: Fraction
) -> list[list[int]]:
    """Partition set indices into groups so that similar sets always share a group."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    bitmaps = [
        (8 * len(signature), int.from_bytes(signature, "little"))
        for signature in signatures
    ]

    def is_candidate_pair(small_idx: int, large_idx: int) -> bool:
        (small_width, small_bitmap), (large_width, large_bitmap) = (
            bitmaps[small_idx],
            bitmaps[large_idx],
        )
        while large_width > small_width:
            large_width //= 2
            large_bitmap = (
                large_bitmap >> large_width ^ large_bitmap & (1 << large_width) - 1
            )
        scaled_max_distance = (denominator - numerator) * (
            sizes[small_idx] + sizes[large_idx]
        )
        return (denominator + numerator) * (
            small_bitmap ^ large_bitmap
        ).bit_count() <= scaled_max_distance

    closed_groups, active_groups = [], []
    for idx in sorted(range(len(sizes)), key=sizes.__getitem__):
        merged_group, unmatched_groups = [], []
        for group in active_groups:
            if denominator * sizes[group[-1]] < numerator * sizes[idx]:
                closed_groups.append(group)
            elif any(is_candidate_pair(member, idx) for member in reversed(group)):
                merged_group += group
            else:
                unmatched_groups.append(group)
        active_groups = [*unmatched_groups, [*merged_group, idx]]
    return closed_groups + active_groups
