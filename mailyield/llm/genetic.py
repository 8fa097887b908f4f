"""Single-island grouping genetic algorithm for bin packing, based on Falkenauer (1996).

A packing maps each item to a zero-based bin index. Genes are bins rather than items: offspring
inherit whole bins, and displaced items are reinserted using best fit.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

UNPLACED = -1
# Maximum number of bins injected by a crossover or removed by a mutation.
_BINS_PER_MUTATION = 12


@dataclass(frozen=True)
class Island:
    """Evolves packings of items with the given lengths into fixed-capacity bins."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def fills(self, packing: np.ndarray) -> np.ndarray:
        """Return the load (total item length) of each bin."""
        is_placed = packing != UNPLACED
        return np.bincount(packing[is_placed], self.lengths[is_placed]).astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost favouring fewer bins, then uneven loads, which make a bin easier to empty."""
        loads = self.fills(packing)
        return len(loads), -int(loads @ loads)

    def founders(self) -> list[np.ndarray]:
        """Return the initial population: best-fit decreasing, plus another packing for diversity.

        This guarantees that the result is never worse than best-fit decreasing.
        """
        return [
            self.best_fit(np.full(len(self.lengths), UNPLACED)),
            self._fill_bin_by_bin(),
        ]

    def evolve(
        self, parents: Sequence[np.ndarray], population_size: int, num_offspring: int
    ) -> list[np.ndarray]:
        """Evolve the population and return its best packings with distinct costs, best first."""
        population = {self.cost(packing): packing for packing in parents}
        for _ in range(num_offspring):
            ranked_costs = sorted(population)
            host_cost = ranked_costs.pop(
                self.random.integers(len(ranked_costs), size=2).min()
            )
            donor_cost = (
                ranked_costs[self.random.integers(len(ranked_costs))]
                if ranked_costs
                else host_cost
            )
            child = self.cross(population[host_cost], population[donor_cost])
            for packing in (child, self.mutate(child)):
                population[self.cost(packing)] = packing
            population = {
                cost: population[cost] for cost in sorted(population)[:population_size]
            }
        return [population[cost] for cost in sorted(population)[:population_size]]

    def cross(self, host: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Perform crossover by injecting some of the donor's well-filled bins into the host.

        A bin is well filled if its load is at least the donor's median. Sampling favours bins whose
        items are in emptier bins in the host. Host bins that would contain a duplicate item are
        removed, and their remaining items are reinserted using best fit.
        """
        loads = self.fills(donor)
        gains = np.bincount(donor, loads[donor] - self.fills(host)[host])
        well_filled_bins = np.flatnonzero(loads >= np.median(loads))
        selected_bins = well_filled_bins[
            self._draw(np.maximum(gains[well_filled_bins], 0))
        ]
        is_injected = np.isin(donor, selected_bins)
        child = np.where(np.isin(host, host[is_injected]), UNPLACED, host)
        child[is_injected] = donor[is_injected] + host.max() + 1
        return self.best_fit(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove a few bins, favouring emptier ones, and try to repack their items into full bins.

        This introduces new genes. Items not packed into a full bin are reinserted using best fit.
        """
        is_removed = np.isin(packing, self._draw(self.capacity - self.fills(packing)))
        subproblem = replace(self, lengths=self.lengths[is_removed])
        repacked = subproblem._fill_bin_by_bin()
        is_full = subproblem.fills(repacked)[repacked] == self.capacity
        child = packing.copy()
        child[is_removed] = np.where(is_full, repacked + packing.max() + 1, UNPLACED)
        return self.best_fit(child)

    def best_fit(self, partial_packing: np.ndarray) -> np.ndarray:
        """Assign each unplaced item, longest first, to the fullest bin that has room for it."""
        packing = partial_packing.copy()
        loads = self.fills(partial_packing)
        unplaced = np.flatnonzero(packing == UNPLACED)
        unplaced = unplaced[np.argsort(-self.lengths[unplaced], kind="stable")]
        min_length = self.lengths[unplaced].min(initial=self.capacity)
        usable_bins = np.flatnonzero(
            (loads > 0) & (loads + min_length <= self.capacity)
        )
        open_bins = sorted(
            zip(
                (self.capacity - loads[usable_bins]).tolist(),
                usable_bins.tolist(),
                strict=True,
            )
        )
        next_bin_id = len(loads)
        for item, length in zip(
            unplaced.tolist(), self.lengths[unplaced].tolist(), strict=True
        ):
            position = bisect_left(open_bins, (length, 0))
            if position == len(open_bins):
                open_bins.append((self.capacity, next_bin_id))
                next_bin_id += 1
            free_space, bin_id = open_bins.pop(position)
            packing[item] = bin_id
            insort(open_bins, (free_space - length, bin_id))
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def _draw(self, weights: np.ndarray) -> np.ndarray:
        """Sample a few indices without replacement, roughly in proportion to their weights."""
        sampling_keys = self.random.exponential(size=len(weights)) / (weights + 0.01)
        sample_size = min(self.random.integers(1, _BINS_PER_MUTATION + 1), len(weights))
        return np.argpartition(sampling_keys, sample_size - 1)[:sample_size]

    def _fill_bin_by_bin(self) -> np.ndarray:
        """Start each bin with the longest remaining item; fill it exactly if one or two items can."""
        length_counts = np.bincount(self.lengths, minlength=self.capacity + 1)
        items_by_length = np.argsort(self.lengths, kind="stable")
        offsets = np.cumsum(length_counts) - length_counts
        packing = np.full(len(self.lengths), UNPLACED)
        bin_id = 0
        free_space = self.capacity
        num_unplaced = len(packing)
        while num_unplaced:
            feasible_lengths = length_counts[: free_space + 1].nonzero()[0]
            if not len(feasible_lengths):
                bin_id, free_space = bin_id + 1, self.capacity
                continue
            length = feasible_lengths[-1]
            if length < free_space < self.capacity:
                paired_lengths = feasible_lengths[
                    length_counts[free_space - feasible_lengths]
                    > (2 * feasible_lengths == free_space)
                ]
                if len(paired_lengths):
                    length = paired_lengths[self.random.integers(len(paired_lengths))]
            length_counts[length] -= 1
            packing[items_by_length[offsets[length] + length_counts[length]]] = bin_id
            free_space = free_space - length
            num_unplaced = num_unplaced - 1
        return packing
