"""Collision-counting LSH on sorted random projections (Huang et al., 2015), run within a task.

Unit vectors are projected onto Gaussian random directions. For two vectors at distance ``d``, the
projected difference is normally distributed with standard deviation ``d``. All probabilities below
follow from this alone, regardless of where the vectors are centred.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

# Bucket width on a projection, as a multiple of the threshold distance. This value gives the best
# trade-off between separating unrelated vectors and keeping near pairs together.
CELL_WIDTH_FACTOR = 5
MAX_DEPTH = 48


def _bits_with_min_count(bitsets: Iterable[np.ndarray], min_count: int) -> np.ndarray:
    """Return the bits that are set in at least ``min_count`` bitsets, for a positive count.

    Uses bit-sliced counters, with one array per binary digit. Each counter is initialized so that
    it overflows on reaching ``min_count``.
    """
    n_digits = min_count.bit_length()
    digits = [
        np.uint64(2**64 - 1 if -min_count >> i & 1 else 0) for i in range(n_digits)
    ]
    overflow = np.uint64(0)
    for carry in bitsets:
        for i, digit in enumerate(digits):
            digits[i], carry = digit ^ carry, digit & carry
        overflow = overflow | carry
    return overflow


@dataclass(frozen=True)
class CollisionCounting:
    """LSH for finding vector pairs with a cosine similarity of at least ``threshold``.

    A pair exactly at the threshold is found with probability at least ``recall``, and closer pairs
    with higher probability. The collision window's half-width is ``reach`` times the threshold
    distance. A tile compares two blocks of about ``block_rows`` vectors.
    """

    threshold: float = 0.93
    recall: float = 0.9999
    n_lines: int = 48
    reach: float = 1.5
    block_rows: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie strictly between 0 and 1")
        if not self.min_collisions:
            raise ValueError("this recall takes more lines or a longer reach")

    @property
    def allowed_misses(self) -> float:
        """The false negative budget per stage, split evenly between bucketing and counting."""
        return (1 - self.recall) / 2

    @property
    def distance(self) -> float:
        return math.sqrt(2 - 2 * self.threshold)

    @property
    def min_collisions(self) -> int:
        """The highest collision count that a pair at the threshold meets within the miss budget."""
        n = self.n_lines
        p = math.erf(self.reach / math.sqrt(2))
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(probability <= self.allowed_misses for probability in cdf)

    def lines(self, n_dims: int) -> np.ndarray:
        return np.random.default_rng([self.seed, 0]).standard_normal(
            (self.n_lines, n_dims)
        )

    def _windows(
        self, queries: np.ndarray, targets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each projection, yield a bitset of the targets in each query's window.

        A window is a contiguous range of the sorted projection, so it is the XOR of two prefixes.
        """
        directions = self.lines(queries.shape[1])
        indices = np.arange(len(targets))
        bits = np.uint64(1) << (indices % 64).astype(np.uint64)
        half_window = self.reach * self.distance
        for centres, values in zip(directions @ queries.T, directions @ targets.T):
            order = np.argsort(values)
            prefixes = np.zeros(
                (len(targets) + 1, math.ceil(len(targets) / 64)), np.uint64
            )
            prefixes[indices + 1, order // 64] = bits[order]
            prefixes = np.bitwise_or.accumulate(prefixes)
            bounds = np.searchsorted(
                values[order], [centres - half_window, centres + half_window]
            )
            yield prefixes.take(bounds[1], axis=0) ^ prefixes.take(bounds[0], axis=0)

    def candidates(
        self, queries: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and target row indices of pairs with at least ``min_collisions``."""
        candidate_bits = _bits_with_min_count(
            self._windows(queries, targets), self.min_collisions
        )
        rows, words = np.nonzero(candidate_bits)
        word_bytes = candidate_bits[rows, words].astype("<u8").view(np.uint8)
        hit, bit = np.divmod(
            np.flatnonzero(np.unpackbits(word_bytes, bitorder="little")), 64
        )
        return rows[hit], words[hit] * 64 + bit

    def same_stretch(self, distance: float) -> float:
        """Return the bucket collision probability at ``distance`` (Datar et al., 2004)."""
        t = CELL_WIDTH_FACTOR * self.distance / max(distance, 1e-9)
        return (
            math.erf(t / math.sqrt(2))
            + math.sqrt(2 / math.pi) * math.expm1(-t * t / 2) / t
        )

    def n_deals(self, depth: int) -> int:
        """Return the number of hash tables, of ``depth`` projections each, to meet the recall."""
        collision_prob = self.same_stretch(self.distance) ** depth
        return (
            math.ceil(math.log(self.allowed_misses) / math.log1p(-collision_prob))
            if depth
            else 1
        )

    def n_cells(self, n_vectors: int) -> int:
        """Return the cell count. Sparse buckets share cells to avoid the cost of tiny groups."""
        return max(math.ceil(2 * n_vectors / self.block_rows), 1)

    def depth(self, n_vectors: int, typical_distance: float) -> int:
        """Return the number of projections per hash table that minimises tiles per vector."""

        def estimate_tiles(depth: int) -> float:
            cell_fraction = min(
                self.same_stretch(typical_distance) ** depth
                + 1 / self.n_cells(n_vectors),
                1,
            )
            return self.n_deals(depth) * (
                1 + cell_fraction * n_vectors / self.block_rows
            )

        return min(range(MAX_DEPTH + 1), key=estimate_tiles)

    def cells(self, unit_vectors: np.ndarray, depth: int, n_cells: int) -> np.ndarray:
        """Return each vector's cell in each hash table, computed as a hash of its bucket ids."""
        rng = np.random.default_rng([self.seed, 1])
        cells = []
        for _ in range(self.n_deals(depth)):
            directions = rng.standard_normal((unit_vectors.shape[1], depth)) / (
                CELL_WIDTH_FACTOR * self.distance
            )
            buckets = np.floor(unit_vectors @ directions + rng.random(depth)).astype(
                np.int64
            )
            cells.append(buckets @ rng.integers(1 << 40, size=depth) % n_cells)
        return np.column_stack(cells).astype(np.int32)
