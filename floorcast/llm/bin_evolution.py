"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array of bin indices, one per item; bins are numbered consecutively from 0. Genes
are whole bins, so crossover and mutation never split a bin that they retain.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

UNPLACED = -1

_MAX_CROSSOVER_BINS = 12
_MAX_EMPTIED_BINS = 4
_SEED_NOISE = 0.05


@dataclass(frozen=True)
class Island:
    """A bin packing instance with its own random number generator."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def loads(self, packing: np.ndarray) -> np.ndarray:
        placed = packing != UNPLACED
        return np.bincount(packing[placed], self.lengths[placed]).astype(np.int64)

    def cost(self, packing: np.ndarray) -> float:
        """Return the bin count minus the mean squared fill ratio, which favours uneven fills."""
        fill_ratios = self.loads(packing) / self.capacity
        return len(fill_ratios) - float(np.mean(fill_ratios**2))

    def is_optimal(self, packing: np.ndarray) -> bool:
        """Check whether the bin count meets a lower bound: total length or items over half a bin."""
        length_bound = -(-self.lengths.sum() // self.capacity)
        return packing.max() + 1 <= max(
            length_bound, np.sum(2 * self.lengths > self.capacity)
        )

    def best_fit(self, partial_packing: np.ndarray, noise: float = 0.0) -> np.ndarray:
        """Assign each unplaced item, longest first, to the fullest bin that has room for it.

        `noise` perturbs the sort order to produce different packings of the same items.
        """
        packing = partial_packing.copy()
        placed = packing != UNPLACED
        packing[placed] = (np.cumsum(np.bincount(packing[placed]) > 0) - 1)[
            packing[placed]
        ]
        free_space = self.capacity - self.loads(packing)
        open_bin_ids = np.flatnonzero(free_space)
        open_bins = sorted(
            zip(free_space[open_bin_ids].tolist(), open_bin_ids.tolist())
        )
        num_bins = len(free_space)

        items = np.flatnonzero(~placed)
        noisy_lengths = self.lengths[items] * (
            1 + noise * self.random.standard_normal(len(items))
        )
        items = items[np.argsort(-noisy_lengths, kind="stable")]
        for item, length in zip(items.tolist(), self.lengths[items].tolist()):
            best_index = bisect_left(open_bins, (length, 0))
            if best_index < len(open_bins):
                available, bin_id = open_bins.pop(best_index)
            else:
                available = self.capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            packing[item] = bin_id
            if available > length:
                insort(open_bins, (available - length, bin_id))
        return packing

    def founders(self, size: int) -> list[np.ndarray]:
        """Build the initial population from best-fit decreasing and randomised variants of it."""
        empty_packing = np.full(len(self.lengths), UNPLACED, np.int32)
        return [self.best_fit(empty_packing, _SEED_NOISE * i) for i in range(size)]

    def crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins and empty the recipient bins that share an item with them."""
        loads = self.loads(donor)
        well_filled = np.flatnonzero(loads >= np.median(loads))
        count = self.random.integers(1, _MAX_CROSSOVER_BINS + 1)
        injected = np.isin(donor, self.random.choice(well_filled, count))
        child = np.where(np.isin(recipient, recipient[injected]), UNPLACED, recipient)
        child[injected] = donor[injected] + recipient.max() + 1
        return child

    def mutate(self, partial_packing: np.ndarray) -> np.ndarray:
        """Empty the least-loaded bin and a few randomly chosen bins that are not full."""
        loads = self.loads(partial_packing)
        open_bin_ids = np.flatnonzero((loads > 0) & (loads < self.capacity))
        if not len(open_bin_ids):
            return partial_packing
        sampled_bins = self.random.choice(
            open_bin_ids, self.random.integers(_MAX_EMPTIED_BINS)
        )
        bins_to_empty = np.append(
            sampled_bins, open_bin_ids[loads[open_bin_ids].argmin()]
        )
        return np.where(
            np.isin(partial_packing, bins_to_empty), UNPLACED, partial_packing
        )

    def evolve(
        self, population: list[np.ndarray], size: int, num_offspring: int
    ) -> list[np.ndarray]:
        """Generate `num_offspring` children and return the `size` best packings, best first.

        Uses binary tournament selection and stops early once a packing is provably optimal.
        """
        by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(num_offspring):
            costs = sorted(by_cost)[:size]
            by_cost = {cost: by_cost[cost] for cost in costs}
            if self.is_optimal(by_cost[costs[0]]):
                break
            winners = self.random.integers(len(costs), size=(2, 2)).min(axis=1)
            recipient, donor = (by_cost[costs[winner]] for winner in winners)
            child = self.best_fit(self.mutate(self.crossover(recipient, donor)))
            by_cost.setdefault(self.cost(child), child)
        return [by_cost[cost] for cost in sorted(by_cost)[:size]]
