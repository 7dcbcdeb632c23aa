"""Jaccard similarity join within one block of sets, using a prefix tree.

Sets are sorted by a global token order and stored as paths in a compressed trie. Probe sets
traverse the tree in batches, so a probe's overlap with an edge is computed once for all sets below
that edge. A probe is pruned from a subtree as soon as the remaining tokens, in the probe or on the
subtree's longest path, are too few to reach the required overlap.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np

from stagelift.llm.arrays import sizes_to_offsets

# Maximum size of a probe batch's bit matrix, in 64-bit words.
_MAX_BATCH_WORDS = 2 << 20


class PrefixTree:
    """Prefix tree over the sets indexed by ``stored``. Each set holds ascending token ids.

    Tokens unique to one set may be omitted from ``sets``, as long as ``sizes`` includes them. The
    tree is represented by the sets in lexicographic order, so every subtree is a contiguous range.
    """

    def __init__(
        self, sets: Sequence[np.ndarray], sizes: np.ndarray, stored: np.ndarray
    ):
        self._sets, self._sizes = sets, sizes
        self._leaves = np.array(
            sorted(stored, key=lambda i: sets[i].astype(">u4").tobytes()), int
        )
        self._depths = np.array([len(sets[leaf]) for leaf in self._leaves], int)
        self._forks = np.array(
            [_common_prefix_length(sets[a], sets[b]) for a, b in pairwise(self._leaves)]
        )

    def join(
        self, probes: np.ndarray, threshold: Fraction, entrances: Sequence[np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(stored set, matching probes, overlaps)`` for pairs that reach ``threshold``.

        A pair is emitted only if its first shared token is in the probe's ``entrances``, and only
        once even if both sets are stored and used as probes. Self-matches are excluded.
        """
        if not len(self._leaves):
            return
        n_words = (
            max((tokens[-1] for tokens in self._sets if len(tokens)), default=0) // 64
            + 1
        )
        batch_size = max(_MAX_BATCH_WORDS // n_words, 1)
        for start in range(0, len(probes), batch_size):
            ids = probes[start : start + batch_size]
            batch = _Party(
                [self._sets[i] for i in ids], [entrances[i] for i in ids], n_words
            )
            yield from self._walk(ids, batch, threshold)

    def _walk(
        self, probes: np.ndarray, batch: "_Party", threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        # Sets of sizes a and b reach the threshold if gain * overlap >= cost * (a + b).
        cost = threshold.numerator
        gain = threshold.numerator + threshold.denominator
        probe_costs = cost * self._sizes[probes]
        leaf_costs = cost * self._sizes[self._leaves]
        leaf_bounds = gain * self._depths - leaf_costs
        leaf_positions = np.full(len(self._sets), -1)
        leaf_positions[self._leaves] = np.arange(len(self._leaves))
        probe_positions = leaf_positions[probes]

        stack = [
            (
                0,
                len(self._leaves),
                0,
                np.arange(len(probes)),
                np.zeros(len(probes), int),
            )
        ]
        while stack:
            low, high, parent_depth, active, overlaps = stack.pop()
            depth = (
                self._forks[low : high - 1].min()
                if high - low > 1
                else self._depths[low]
            )
            path = self._sets[self._leaves[low]][:depth]
            mask = probe_positions[active] < high - 1
            active, overlaps = batch.follow(
                path[parent_depth:], active[mask], overlaps[mask]
            )

            subtree_bound = leaf_bounds[low:high].max() - gain * depth
            probe_bound = (
                gain * batch.remaining(path, active) - leaf_costs[low:high].min()
            )
            viable = (
                gain * overlaps + np.minimum(subtree_bound, probe_bound)
                >= probe_costs[active]
            )
            active, overlaps = active[viable], overlaps[viable]
            if not len(active):
                continue
            if high - low == 1:
                yield self._leaves[low], probes[active], overlaps
                continue
            splits = low + 1 + np.flatnonzero(self._forks[low : high - 1] == depth)
            children = pairwise([low, *splits.tolist(), high])
            stack += [(*child, depth, active, overlaps) for child in children]


class _Party:
    """A batch of probe sets stored as bitsets, for vectorised comparison against an edge."""

    def __init__(
        self, sets: Sequence[np.ndarray], entrances: Sequence[np.ndarray], n_words: int
    ):
        self._stride = 64 * n_words
        self._bounds = sizes_to_offsets([len(tokens) for tokens in sets])
        self._cells = self._cells_of(sets)
        self._bits, self._entrances = (
            _to_bitset(positions, len(sets) * n_words).reshape(len(sets), n_words)
            for positions in (self._cells, self._cells_of(entrances))
        )

    def _cells_of(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        return np.concatenate(
            [row * self._stride + tokens for row, tokens in enumerate(sets)]
        )

    def follow(
        self, edge: np.ndarray, active: np.ndarray, overlaps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Add the edge's overlap and drop probes whose first match is not in ``entrances``."""
        if not len(edge) or not len(active):
            return active, overlaps
        start, end = edge[0] // 64, edge[-1] // 64 + 1
        shared = self._bits[active, start:end] & _to_bitset(
            edge - 64 * start, end - start
        )
        edge_overlaps = np.bitwise_count(shared).sum(axis=1, dtype=int)
        valid = np.ones(len(active), bool)
        if len(new := np.flatnonzero((overlaps == 0) & (edge_overlaps > 0))):
            column = (shared[new] != 0).argmax(axis=1)
            word = shared[new, column]
            valid[new] = (
                word & -word & self._entrances[active[new], start + column] != 0
            )
        return active[valid], (overlaps + edge_overlaps)[valid]

    def remaining(self, path: np.ndarray, active: np.ndarray) -> np.ndarray:
        """Count the tokens of each active probe that sort after the last token of ``path``."""
        next_positions = active * self._stride + (path[-1] + 1 if len(path) else 0)
        return self._bounds[active + 1] - np.searchsorted(self._cells, next_positions)


def _to_bitset(positions: np.ndarray, n_words: int) -> np.ndarray:
    bits = np.zeros(n_words, np.uint64)
    np.add.at(bits, positions >> 6, np.uint64(1) << (positions & 63).astype(np.uint64))
    return bits


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the longest common prefix."""
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())
