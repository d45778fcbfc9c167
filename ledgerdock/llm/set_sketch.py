"""Word shingling and SetSketch signatures for estimating Jaccard similarity.

See Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog", VLDB 2021. Each element generates exponentially
spaced arrival times that are assigned to random registers, and each register stores the truncated logarithm of its
minimum. The probability that two sets have the same value in a register approximates their Jaccard similarity.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerdock.llm.arrays import (
    EncodedWords,
    is_run_start,
    offsets_to_segment_ids,
    concat_ranges,
    splitmix64,
    bits_to_uniform,
)

# With this base and rate, two-byte registers support sets of up to 10**18 elements and rarely collide.
BASE = 1.001
RATE = 20.0
REGISTER = np.dtype("<u2")


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, with per-text offsets.

    ASCII letters are lowercased. A text shorter than ``width`` words is a single shingle; one with no words has none.
    """
    words = EncodedWords.of(pc.ascii_lower(texts))
    lengths = np.diff(words.bounds)
    starts = words.bounds[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(words.index) + width * (len(texts) + 1), np.uint64)
    padded[concat_ranges(starts, lengths)] = words.distinct_hashes()[words.index]
    factors = splitmix64(np.arange(width)) | 1
    window_hashes = sum(
        padded[position : position - width] * factor
        for position, factor in enumerate(factors)
    )

    counts = np.maximum(lengths - width + 1, lengths > 0)
    shingles = splitmix64(window_hashes[concat_ranges(starts, counts)])
    offsets = np.append(0, counts.cumsum())
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    distinct_indices = np.flatnonzero(
        is_run_start(shingles) | is_run_start(offsets_to_segment_ids(offsets))
    )
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def sketch(elements: np.ndarray, offsets: np.ndarray, n_registers: int) -> np.ndarray:
    """Compute a row of ``n_registers`` registers for each set of hashes.

    An element stops early once its arrival time can no longer update any register of its set, so a large set needs
    about one draw per element.
    """
    min_times = np.full((len(offsets) - 1, n_registers), np.inf)
    set_ids = offsets_to_segment_ids(offsets)
    last_times = np.zeros(len(elements))
    n_draws = 0
    while len(elements):
        bits = splitmix64(
            elements, np.arange(n_draws, n_draws := n_draws + 1 + n_draws // 3)[:, None]
        )
        times = last_times - np.log(bits_to_uniform(bits)).cumsum(axis=0)
        register_ids = (bits & 0xFFFFFF).view(np.int64) % n_registers
        np.minimum.at(
            min_times.reshape(-1),
            (set_ids * n_registers + register_ids).reshape(-1),
            times.reshape(-1),
        )
        active = np.flatnonzero(times[-1] < min_times.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_times = times[-1][active]
    register_values = 1 - np.log(min_times / (RATE * n_registers)) / math.log(BASE)
    return register_values.clip(0, np.iinfo(REGISTER).max).astype(REGISTER)


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge the sketches of two sets into the sketch of their union."""
    return np.maximum(first, second)


class JaccardLikelihood:
    """The likelihood function of Jaccard similarity for pairs of sets, given their sketches and cardinalities."""

    def __init__(
        self,
        first: np.ndarray,
        second: np.ndarray,
        first_size: np.ndarray,
        second_size: np.ndarray,
    ) -> None:
        self._higher = np.count_nonzero(first > second, axis=1)
        self._lower = np.count_nonzero(first < second, axis=1)
        self._equal = first.shape[1] - self._higher - self._lower
        self._share = first_size / (first_size + second_size)
        self._most = np.minimum(first_size, second_size) / np.maximum(
            first_size, second_size
        )

    def log_of(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of ``similarity``, up to an additive constant."""
        p_higher = _higher_register_probability(
            self._share - (1 - self._share) * similarity
        )
        p_lower = _higher_register_probability(
            1 - self._share - self._share * similarity
        )
        return (
            self._higher * np.log(p_higher)
            + self._lower * np.log(p_lower)
            + self._equal * np.log1p(-p_higher - p_lower)
        )

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood similarity. The log-likelihood is concave, so grid refinement converges."""
        best = self._most / 2
        radius = self._most / 2
        pair_indices = np.arange(len(self._most))
        for _ in range(4):
            grid = (best + radius * np.linspace(-1, 1, 9)[:, None]).clip(0, self._most)
            best = grid[self.log_of(grid).argmax(axis=0), pair_indices]
            radius = radius / 4
        return best

    def may_reach(self, threshold: float, false_negative_rate: float) -> np.ndarray:
        """Check whether each pair's similarity could reach ``threshold``, using a likelihood-ratio test.

        A pair at or above the threshold is rejected with a probability below ``false_negative_rate``.
        """
        mle = self.estimate()
        is_plausible = (mle >= threshold) | (
            self.log_of(threshold) - self.log_of(mle) >= math.log(false_negative_rate)
        )
        return is_plausible & (self._most >= threshold - 1e-9)


def _higher_register_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set has the higher register, given the fraction of the union found only in it."""
    return -np.log1p(
        -np.maximum(exclusive_fraction, 1e-15) * (BASE - 1) / BASE
    ) / math.log(BASE)
