"""Word shingles and their b-bit MinHash signatures (Li and König, 2010)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import expr

from samefolk.llm.hashing import GOLDEN_GAMMA, WHITESPACE, mix64, token_hashes

_BYTE_CLASSES = bytes(byte not in WHITESPACE for byte in range(256))


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and the per-text offsets.

    Texts are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than
    ``width`` words yields one shingle, and a text with no words yields none.
    """
    word_hashes, offsets = token_hashes(pc.ascii_lower(texts), _BYTE_CLASSES)
    n_words = np.diff(offsets)
    words_remaining = np.repeat(offsets[1:], n_words) - np.arange(len(word_hashes))
    shingles = word_hashes
    for shift in range(1, width):
        shingles = shingles * GOLDEN_GAMMA + np.roll(word_hashes, -shift) * (
            words_remaining > shift
        )
    shingles = mix64(
        shingles[words_remaining >= np.repeat(np.minimum(n_words, width), n_words)]
    )

    offsets = np.cumsum([0, *np.maximum(n_words - width + 1, n_words > 0)])
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


@dataclass(frozen=True)
class BitMinHash:
    """b-bit MinHash and LSH parameters for near-duplicate detection.

    Two texts are near-duplicates if the Jaccard similarity of their ``shingle_words``-word shingles
    is at least ``threshold``. A pair becomes a candidate if all ``band_rows`` MinHash values match in
    any of the ``n_bands`` bands. It is pruned if the similarity estimated from ``bits`` bits per value
    is more than ``slack`` standard errors below the threshold. With the defaults, the false negative
    rate is about 1 in 100,000 at the threshold, and below 1 in 10^8 at a similarity of 0.8 or more.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    n_bands: int = 48
    band_rows: int = 5
    bits: int = 4
    slack: float = 4.5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, not {self.threshold}"
            )
        if (
            min(self.shingle_words, self.n_bands, self.band_rows, self.bits) < 1
            or self.bits > 32
        ):
            raise ValueError("sizes must be positive, and bits at most 32")

    @property
    def n_hashes(self) -> int:
        return self.n_bands * self.band_rows

    @property
    def plane_words(self) -> int:
        """Number of 64-bit words per bit plane. A signature has one plane per retained bit."""
        return math.ceil(self.n_hashes / 64)

    @property
    def lowest_estimate(self) -> float:
        """Minimum estimated similarity for a pair to proceed to exact comparison."""
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.threshold
        std_error = math.sqrt(match_prob * (1 - match_prob) / self.n_hashes) / (
            1 - collision_prob
        )
        return self.threshold - self.slack * std_error

    def sketch(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's bit-packed signature and LSH band keys, as rows of 64-bit integers."""
        n_sets = len(offsets) - 1
        non_empty = np.diff(offsets) > 0
        seeds = mix64(np.arange(1, self.n_hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA)
        values = (shingles >> 32).astype(np.uint32)
        starts = offsets[:-1][non_empty]
        min_hashes = np.zeros((self.n_hashes, n_sets), np.uint64)
        min_hashes[:, non_empty] = [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in seeds.astype(np.uint32) | 1
        ]
        # A product's low bits depend only on the low bits of its factors, so remix before use.
        min_hashes = mix64(np.ascontiguousarray(min_hashes.T) + seeds)

        planes = np.zeros((n_sets, self.bits, 64 * self.plane_words), bool)
        for bit in range(self.bits):
            planes[:, bit, : self.n_hashes] = min_hashes >> bit & 1
        signatures = np.packbits(planes.reshape(n_sets, -1), axis=1).view(np.int64)
        band_keys = min_hashes.reshape(n_sets, self.n_bands, self.band_rows).sum(axis=2)
        return signatures, band_keys.view(np.int64)

    def _corrected(self, n_mismatches):
        """Return the fraction of matching MinHash values, corrected for random b-bit collisions."""
        return 1 - n_mismatches / (self.n_hashes * (1 - 2.0**-self.bits))

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity between ``signature`` and each of ``others``."""
        diff_planes = (
            (signature ^ others)
            .view(np.uint64)
            .reshape(len(others), self.bits, self.plane_words)
        )
        return self._corrected(
            np.bitwise_count(np.bitwise_or.reduce(diff_planes, axis=1)).sum(axis=1)
        )

    def estimate_column(self, left: str, right: str) -> Column:
        """Build the equivalent of ``estimate`` for two signature columns, as a native Spark expression."""
        mismatch_masks = []
        for word in range(self.plane_words):
            indices = range(word, self.bits * self.plane_words, self.plane_words)
            mismatch_masks.append(
                " | ".join(f"({left}[{i}] ^ {right}[{i}])" for i in indices)
            )
        return self._corrected(
            expr(" + ".join(f"bit_count({mask})" for mask in mismatch_masks))
        )

    def is_near(self, n_shared: np.ndarray, total_sizes: np.ndarray) -> np.ndarray:
        """Check the Jaccard threshold exactly, given the intersection size and summed set sizes."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return (n_shared > 0) & (
            n_shared * threshold.denominator
            >= (total_sizes - n_shared) * threshold.numerator
        )
