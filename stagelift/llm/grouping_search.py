"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array that maps each item to a bin, with bins numbered consecutively from 0. Genes
are whole bins, so offspring inherit well-packed groups rather than individual assignments.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNASSIGNED = -1
_MOST_INJECTED, _MOST_DISSOLVED = 24, 3


@dataclass(frozen=True)
class Island:
    """Genetic operators over the items to pack, with a per-island random number generator."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def found(self, size: int) -> list[np.ndarray]:
        """Initialize a population by best-fit decreasing, with sort noise increasing from zero."""
        empty_packing = np.full(len(self.lengths), _UNASSIGNED)
        return [
            self.best_fit(empty_packing, noise) for noise in np.linspace(0, 0.3, size)
        ]

    def evolve(
        self, population: list[np.ndarray], size: int, num_children: int
    ) -> list[np.ndarray]:
        """Breed ``num_children`` offspring and return the ``size`` fittest packings, best first."""
        by_cost = {
            self.cost(packing): packing for packing in sorted(population, key=bytes)
        }
        for _ in range(num_children):
            costs = sorted(by_cost)[:size]
            # Tournament selection: each parent is the better of two random candidates.
            parents = self.random.integers(len(costs), size=(2, 2)).min(axis=1)
            child = self.cross(*(by_cost[costs[parent]] for parent in parents))
            by_cost = {cost: by_cost[cost] for cost in costs} | {
                self.cost(child): child
            }
        return [by_cost[cost] for cost in sorted(by_cost)[:size]]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Score by bin count. Ties favour uneven loads, which are closer to freeing a bin."""
        loads = self.loads(packing)
        return len(loads), -int(loads @ loads)

    def loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Perform crossover by injecting some of the donor's fullest bins into the receiver.

        Receiver bins that contain an injected item are removed. As a mutation, so are a few of its
        emptiest bins. The displaced items are reinserted by best fit.
        """
        donor_loads = self.loads(donor)
        receiver_loads = self.loads(receiver)
        count = self.random.integers(
            1, min(_MOST_INJECTED, len(donor_loads) // 2 + 1), endpoint=True
        )
        fullest = np.argpartition(
            -donor_loads - self.random.random(len(donor_loads)), count - 1
        )[:count]
        injected = np.isin(donor, fullest)
        emptiest = np.argsort(receiver_loads, kind="stable")[
            : self.random.integers(_MOST_DISSOLVED + 1)
        ]
        displaced = np.isin(receiver, np.concatenate((receiver[injected], emptiest)))
        child = np.where(
            injected,
            donor + len(receiver_loads),
            np.where(displaced, _UNASSIGNED, receiver),
        )
        return self.best_fit(child, self.random.choice([0.0, 0.2]))

    def best_fit(self, packing: np.ndarray, noise: float = 0.0) -> np.ndarray:
        """Place each unassigned item, longest first, in the fullest bin that can hold it."""
        used = np.bincount(packing + 1)[1:] > 0
        packing = np.append(np.cumsum(used) - 1, _UNASSIGNED)[packing].astype(np.int32)
        residuals = self.capacity - self.loads(packing)
        open_ids = np.flatnonzero(residuals)
        open_bins = sorted(zip(residuals[open_ids].tolist(), open_ids.tolist()))
        num_bins = len(residuals)

        unassigned = np.flatnonzero(packing == _UNASSIGNED)
        priority = self.lengths[unassigned] * self.random.lognormal(
            0, noise, len(unassigned)
        )
        unassigned = unassigned[np.argsort(-priority, kind="stable")]
        assignments = []
        for length in self.lengths[unassigned].tolist():
            index = bisect_left(open_bins, (length,))
            if index < len(open_bins):
                residual, bin_id = open_bins.pop(index)
            else:
                residual = self.capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            insort(open_bins, (residual - length, bin_id))
            assignments.append(bin_id)
        packing[unassigned] = assignments
        return packing
