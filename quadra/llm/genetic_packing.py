"""A single island of a grouping genetic algorithm for bin packing, based on Falkenauer (1996).

A packing is an array mapping each item to a bin id, with ids numbered consecutively from 0. Each gene is a whole bin.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable

import numpy as np

BIN_DTYPE = np.dtype("<i4")
UNASSIGNED_BIN = -1

# An open bin is encoded as one integer: remaining capacity in the high bits and the bin id in this many low bits.
NUMBER_BITS = 32

CROSSOVER_BINS = 24
MUTATION_BINS = 3
ORDER_NOISE = 0.05


class Island:
    """A population of packings of the same items, sorted by cost. ``lengths`` must be in descending order."""

    def __init__(
        self, lengths: np.ndarray, capacity: int, size: int, rng: np.random.Generator
    ):
        self.lengths = lengths.astype(np.int64)
        self.capacity = capacity
        self.size = size
        self.random = rng
        self.population: list[tuple[tuple[int, int], np.ndarray]] = []

    def seed(self) -> None:
        """Initialize the population with best-fit decreasing, plus best fit on randomly perturbed item orders."""
        for noise in [0.0, *[ORDER_NOISE] * (self.size - 1)]:
            order = np.argsort(
                -self.lengths * self.random.lognormal(0, noise, len(self.lengths)),
                kind="stable",
            )
            self.admit([self._best_fit(np.full(len(order), UNASSIGNED_BIN), order)])

    def admit(self, packings: Iterable[np.ndarray]) -> None:
        """Add packings and keep the best ``size``. On equal cost only the newest is kept, to preserve diversity."""
        packings_by_cost = dict(self.population) | {
            self.cost(packing): packing for packing in packings
        }
        self.population = [
            (cost, packings_by_cost[cost])
            for cost in sorted(packings_by_cost)[: self.size]
        ]

    def breed(self, n_children: int) -> None:
        """Generate children by tournament selection, crossover and mutation, admitting them one at a time."""
        for _ in range(n_children):
            self.admit(
                [self.mutate(self.cross(self._tournament(), self._tournament()))]
            )

    def is_optimal(self) -> bool:
        """Return whether the best packing reaches a lower bound on the number of bins."""
        volume_bound = -(-self.lengths.sum() // self.capacity)
        return self.population[0][0][0] <= max(
            volume_bound, np.count_nonzero(2 * self.lengths > self.capacity)
        )

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost favoring fewer bins, then uneven loads, since a nearly empty bin is easiest to eliminate."""
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins, drop the receiver bins that overlap them, and reinsert unassigned items."""
        loads = self._fills(donor)
        well_filled_bins = np.flatnonzero(loads >= np.median(loads))
        n_bins = self.random.integers(min(CROSSOVER_BINS, len(well_filled_bins))) + 1
        is_injected = np.isin(
            donor, self.random.choice(well_filled_bins, n_bins, replace=False)
        )
        child = np.where(
            np.isin(receiver, receiver[is_injected]), UNASSIGNED_BIN, receiver
        )
        child[is_injected] = donor[is_injected] + receiver.max() + 1
        return self._best_fit(child, np.flatnonzero(child == UNASSIGNED_BIN))

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove the emptiest bin and a few random ones, swap their items for shorter ones, then best-fit the rest."""
        loads = self._fills(packing)
        removed_bins = [
            loads.argmin(),
            *self.random.integers(len(loads), size=MUTATION_BINS - 1),
        ]
        child = np.where(np.isin(packing, removed_bins), UNASSIGNED_BIN, packing)
        free_space = self.capacity - loads
        swap_candidates = np.flatnonzero(
            (child != UNASSIGNED_BIN) & (free_space[child] > 0)
        )
        for item in np.flatnonzero(child == UNASSIGNED_BIN):
            gains = self.lengths[item] - self.lengths[swap_candidates]
            gains[gains > free_space[child[swap_candidates]]] = 0
            if gains.max(initial=0) > 0:
                best_idx = gains.argmax()
                free_space[child[swap_candidates[best_idx]]] -= gains[best_idx]
                child[item], child[swap_candidates[best_idx]] = (
                    child[swap_candidates[best_idx]],
                    UNASSIGNED_BIN,
                )
                swap_candidates[best_idx] = item
        return self._best_fit(child, np.flatnonzero(child == UNASSIGNED_BIN))

    def _tournament(self) -> np.ndarray:
        return self.population[
            self.random.integers(len(self.population), size=2).min()
        ][1]

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing - UNASSIGNED_BIN, self.lengths)[1:].astype(np.int64)

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each of ``items``, in order, to the fullest bin it fits in, then renumber the bins."""
        loads = self._fills(packing)
        open_bin_ids = np.flatnonzero((loads > 0) & (loads < self.capacity))
        open_bins = np.sort(
            (self.capacity - loads[open_bin_ids]) << NUMBER_BITS | open_bin_ids
        ).tolist()
        next_bin_id, assignments = len(loads), []
        for encoded_length in (self.lengths[items] << NUMBER_BITS).tolist():
            idx = bisect_left(open_bins, encoded_length)
            if idx == len(open_bins):
                open_bins.append(self.capacity << NUMBER_BITS | next_bin_id)
                next_bin_id += 1
            updated_bin = open_bins.pop(idx) - encoded_length
            assignments.append(updated_bin & (1 << NUMBER_BITS) - 1)
            if updated_bin >> NUMBER_BITS:
                insort(open_bins, updated_bin)
        packing[items] = assignments
        return (np.cumsum(np.bincount(packing) > 0) - 1).astype(BIN_DTYPE)[packing]
