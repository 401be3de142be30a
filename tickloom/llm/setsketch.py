"""SetSketch registers for sets of word shingles (Ertl, "SetSketch", VLDB 2021).

Each element seeds a sequence of exponentially spaced points, and each point is assigned to a random
register. A register stores the quantized logarithm of its minimum point. The fraction of equal
registers in two sketches approximates their Jaccard similarity, so bands of registers can be used
as LSH keys. The sketch of a union is the register-wise maximum of the input sketches.
"""

import numpy as np
import pyarrow as pa

from tickloom.llm.arrays import (
    GOLDEN_GAMMA,
    expand_group_indices,
    counts_to_offsets,
    mark_run_starts,
    mix64,
    hash_words,
)

REGISTER_DTYPE = np.dtype("<u2")

# The paper's parameters for two-byte registers: logarithm base and exponential rate.
_BASE = 1.001
_RATE = 20.0
_BISECTION_STEPS = 24


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes and the offsets of each set.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """
    words, offsets = hash_words(texts)
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    set_ids, positions = expand_group_indices(shingle_counts)
    padded = np.insert(words, np.repeat(offsets[1:], width - 1), 0)
    windows = padded[: len(padded) - width + 1].copy()
    for step in range(1, width):
        windows *= GOLDEN_GAMMA
        windows += padded[step : step + len(windows)]
    shingles = mix64(windows[offsets[set_ids] + (width - 1) * set_ids + positions])
    for shingle_set in np.split(shingles, counts_to_offsets(shingle_counts)[1:-1]):
        shingle_set.sort()
    is_first = mark_run_starts(set_ids, shingles)
    return shingles[is_first], counts_to_offsets(
        np.bincount(set_ids[is_first], minlength=len(texts))
    )


def sketch(elements: np.ndarray, offsets: np.ndarray, n_registers: int) -> np.ndarray:
    """Compute one row of ``n_registers`` registers per set. Empty sets produce all zeros."""
    min_points = np.full((len(offsets) - 1, n_registers), np.inf)
    set_ids = np.repeat(np.arange(len(min_points)), np.diff(offsets))
    last_points = np.zeros(len(elements))
    n_drawn = 0
    while len(elements):
        steps = np.arange(n_drawn + 1, n_drawn + 2 + n_drawn // 2, dtype=np.uint64)
        bits = mix64((steps * GOLDEN_GAMMA)[:, None] + elements)
        uniform = ((bits >> np.uint64(16)) + 0.5) * 2.0**-48
        points = last_points - np.cumsum(np.log(uniform), axis=0)
        registers = (bits & np.uint64(0xFFFF)).view(np.int64) * n_registers >> 16
        np.minimum.at(
            min_points.reshape(-1),
            (set_ids * n_registers + registers).ravel(),
            points.ravel(),
        )
        # Points only increase, so drop an element once it cannot lower any register's minimum.
        is_active = points[-1] < min_points.max(axis=1)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        last_points = points[-1][is_active]
        n_drawn += len(steps)
    levels = np.floor(1 - np.log(min_points / (_RATE * n_registers)) / np.log(_BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge two arrays of sketches pairwise, returning the sketch of each union."""
    return np.maximum(first, second)


class JointEstimator:
    """Maximum-likelihood estimator of Jaccard similarity from pairs of sketches and set sizes.

    Uses the counts of higher and lower registers, which is more informative than equality alone.
    """

    def __init__(
        self, first, second, first_sizes: np.ndarray, second_sizes: np.ndarray
    ):
        self._higher = (first > second).sum(axis=1)
        self._lower = (first < second).sum(axis=1)
        self._equal = first.shape[1] - self._higher - self._lower
        self._share = first_sizes / (first_sizes + second_sizes)

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of ``similarity`` for each pair of sketches."""

        def compute_prob_higher(size_fraction: np.ndarray) -> np.ndarray:
            exclusive_fraction = size_fraction - (1 - size_fraction) * similarity
            return -np.log1p(-exclusive_fraction * (_BASE - 1) / _BASE) / np.log(_BASE)

        p_higher = compute_prob_higher(self._share)
        p_lower = compute_prob_higher(1 - self._share)
        outcomes = (
            (self._higher, p_higher),
            (self._lower, p_lower),
            (self._equal, 1 - p_higher - p_lower),
        )
        return sum(count * np.log(np.maximum(prob, 1e-300)) for count, prob in outcomes)

    def estimate(self) -> np.ndarray:
        """Estimate similarity by bisection on the slope of the concave log-likelihood."""
        min_fraction = np.minimum(self._share, 1 - self._share)
        low = np.zeros(len(min_fraction))
        high = min_fraction / (1 - min_fraction)
        for _ in range(_BISECTION_STEPS):
            mid, delta = (low + high) / 2, (high - low) / 1024
            is_increasing = self.log_likelihood(mid + delta) > self.log_likelihood(
                mid - delta
            )
            low = np.where(is_increasing, mid, low)
            high = np.where(is_increasing, high, mid)
        return (low + high) / 2
