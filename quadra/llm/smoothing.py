"""N-gram smoothing with the three absolute discounts of modified Kneser-Ney (Chen and Goodman, 1998)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from quadra.llm.ngrams import hash_of

# Fallback discounts for counts of 1, 2 and 3 or more, used when there is too little data to estimate them.
DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)

# Fibonacci hashing: the multiplier is odd, so hashes stay distinct, and nearby values get well-spread leading bits.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def count_of_counts(counts: np.ndarray) -> list[int]:
    """Return how many of the counts equal 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=5)[1:5].tolist()


def estimate_discounts(count_freqs: Sequence[int]) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3 or more from the number of n-grams seen 1, 2, 3 and 4 times."""
    if min(count_freqs) > 0:
        ratio = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
        estimates = [
            count - (count + 1) * ratio * count_freqs[count] / count_freqs[count - 1]
            for count in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return np.array([0.0, *estimates])
    return np.array([0.0, *DEFAULT_DISCOUNTS])


class NgramTable:
    """Lookup table from distinct n-gram ``hashes`` to value columns. ``hashes`` is modified and sorted in place.

    The leading bits of a hash select the start offset for a linear scan, which rarely takes more than one step.
    """

    def __init__(self, hashes: np.ndarray, *columns: np.ndarray):
        n_bits = max(len(hashes).bit_length(), 1)
        hashes *= HASH_MULTIPLIER
        order = np.argsort(hashes)
        # Pad each column with a trailing zero, the default value for missing n-grams.
        self.columns = [np.pad(values[order], (0, 1)) for values in columns]
        del order
        hashes.sort()
        self.size, self.shift = len(hashes), 64 - n_bits
        self.hashes = hashes if self.size else np.zeros(1, np.uint64)
        self.starts = np.zeros(2**n_bits + 1, np.min_scalar_type(len(hashes)))
        np.add.at(
            self.starts[1:], self._leading_bits(hashes), self.starts.dtype.type(1)
        )
        np.cumsum(self.starts, dtype=self.starts.dtype, out=self.starts)

    def find(self, ngrams: np.ndarray) -> list[np.ndarray]:
        """Look up each n-gram's value in every column, returning 0 for missing n-grams."""
        keys = hash_of(ngrams) * HASH_MULTIPLIER
        positions = self.starts.take(self._leading_bits(keys)).astype(np.intp)
        pending = np.flatnonzero(
            (self.hashes.take(positions, mode="clip") < keys)
            & (keys <= self.hashes[-1])
        )
        while len(pending):
            positions[pending] += 1
            pending = pending.compress(
                self.hashes.take(positions[pending]) < keys[pending]
            )
        positions = np.where(
            self.hashes.take(positions, mode="clip") == keys, positions, self.size
        )
        return [values.take(positions) for values in self.columns]

    def _leading_bits(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self.shift).view(np.int64)


def unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and their inverse indices, using less than half the memory of ``np.unique``."""
    order = np.argsort(keys)
    keys = keys[order]
    is_new = np.ones(len(keys), bool)
    is_new[1:] = keys[1:] != keys[:-1]
    keys = keys[is_new]
    inverse = np.empty(len(order), np.min_scalar_type(len(keys)))
    inverse[order] = np.cumsum(is_new, dtype=inverse.dtype)
    inverse -= 1
    return keys, inverse


def _compute_backoff_weights(
    contexts: np.ndarray, counts: np.ndarray, discounts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct contexts with their total counts and backoff weights (the discounted probability mass).

    ``contexts`` is sorted in place.
    """
    counts = counts[np.argsort(contexts)]
    contexts.sort()
    is_new = np.ones(len(contexts), bool)
    is_new[1:] = contexts[1:] != contexts[:-1]
    contexts = contexts[is_new]
    starts = np.flatnonzero(is_new)
    totals = np.add.reduceat(
        counts, starts, dtype=np.min_scalar_type(-1 - int(counts.sum()))
    )
    backoff_weights = np.add.reduceat(discounts[np.minimum(counts, 3)], starts)
    backoff_weights /= totals
    return contexts, totals, backoff_weights


class NgramOrder:
    """Counts and backoff weights for one n-gram order. Must hold every n-gram of each context it contains.

    ``columns`` holds the context hashes, the n-gram hashes, the counts, and any extra values to look up with the
    counts. The hash arrays are popped from the list to avoid keeping two copies in memory.
    """

    def __init__(self, discounts: np.ndarray, columns: list[np.ndarray]):
        self.discounts, counts = discounts, columns[2]
        self.contexts = NgramTable(
            *_compute_backoff_weights(columns.pop(0), counts, discounts)
        )
        self.counts = NgramTable(columns.pop(0), *columns)

    def interpolate(
        self, ngrams: np.ndarray, counts: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        """Return the probability of each n-gram's last word, interpolated with its lower-order probability."""
        totals, backoff_weights = self.contexts.find(ngrams[:-1])
        discounted_probs = (
            counts - self.discounts.take(np.minimum(counts, 3))
        ) / np.maximum(totals, 1)
        return (
            discounted_probs
            + np.where(totals > 0, backoff_weights, 1.0) * lower_order_probs
        )


@dataclass(frozen=True)
class UnigramModel:
    """Unigram probabilities. The discounted mass is redistributed uniformly, adding ``floor`` to each word.

    Unseen words share one extra vocabulary entry, whose probability is split by ``shape_shares``, the word shape
    distribution of the seen words.
    """

    discounts: np.ndarray
    total: int
    floor: float
    shape_shares: np.ndarray

    def of_counts(self, counts: np.ndarray) -> np.ndarray:
        """Return the probability of each seen word or marker from its count."""
        return (counts - self.discounts[np.minimum(counts, 3)]) / max(
            self.total, 1
        ) + self.floor

    def of_words(self, counts: np.ndarray, shapes: np.ndarray) -> np.ndarray:
        """Return the probability of each word, using its shape only if it is unseen (count 0)."""
        return self.of_counts(counts) * np.where(
            counts > 0, 1.0, self.shape_shares[shapes]
        )
