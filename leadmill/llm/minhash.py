"""b-bit MinHash signatures of word shingles (Li and König, 2010). This code runs on executors."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from leadmill.llm.words import NON_SPACE, Words, gram_codes, gram_hashes, splitmix64

_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHash:
    """MinHash and LSH parameters and operations for near-duplicate detection.

    Two texts are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``percent / 100``. A signature has ``permutations`` min-hashes. Each group of ``band_rows`` forms an
    LSH band key, after which only the lowest ``bits`` (1, 2, 4 or 8) of each min-hash are stored. With the
    defaults, a signature takes 64 bytes and the false negative rate exactly at the threshold is 3 in a million.
    """

    shingle_words: int = 5
    percent: int = 80
    permutations: int = 256
    band_rows: int = 6
    bits: int = 2

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.permutations * self.bits % 64:
            raise ValueError(
                "Signatures must fill whole 64-bit words with fields of 1, 2, 4 or 8 bits"
            )

    def shingle_sets(self, texts: pa.Array, exact: bool) -> list[np.ndarray]:
        """Return the sorted, distinct shingles of each text.

        A text shorter than the shingle size yields one shingle, and a text with no words yields none. Shingles are
        64-bit hashes or, if ``exact``, collision-free codes that are only comparable within this batch of texts.
        """
        words = Words(texts, NON_SPACE)
        padding = self.shingle_words - 1
        values = words.encode(lower=True)[0] + 1 if exact else words.hashes(lower=True)
        padded = np.zeros(len(values) + padding * len(texts), values.dtype)
        padded[np.arange(len(values)) + padding * words.owner] = values
        shingles = (gram_codes if exact else gram_hashes)(padded, self.shingle_words)
        starts = words.bounds[:-1] + padding * np.arange(len(texts))
        counts = np.maximum(words.counts - padding, np.minimum(words.counts, 1))
        return [
            _distinct(shingles[start : start + count])
            for start, count in zip(starts, counts, strict=True)
        ]

    def minima(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's min-hash under each permutation, rehashed so that the low bits are uniform."""
        multipliers = splitmix64(np.arange(self.permutations)).astype(
            np.uint32
        ) | np.uint32(1)
        min_hashes = np.full(
            (len(shingle_sets), self.permutations), np.iinfo(np.uint32).max, np.uint32
        )
        for row, shingles in zip(min_hashes, shingle_sets, strict=True):
            hashes = splitmix64(shingles).astype(np.uint32) | np.uint32(1)
            for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    row,
                    (
                        hashes[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
                    ).min(axis=0),
                    out=row,
                )
        return splitmix64(
            min_hashes
            + (np.arange(self.permutations, dtype=np.uint64) << np.uint64(32))
        )

    def band_keys(self, min_hashes: np.ndarray) -> np.ndarray:
        num_bands = self.permutations // self.band_rows
        bands = min_hashes[:, : num_bands * self.band_rows].reshape(
            len(min_hashes), num_bands, self.band_rows
        )
        return bands.sum(axis=2).view(np.int64)

    def pack(self, min_hashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of the min-hashes into 64-bit words."""
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        fields = (min_hashes & np.uint64(2**self.bits - 1)).reshape(
            len(min_hashes), -1, len(shifts)
        )
        return np.bitwise_or.reduce(fields << shifts, axis=2)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from packed signatures, correcting for random collisions."""
        diff_bits, shift = left ^ right, 1
        while shift < self.bits:
            diff_bits |= diff_bits >> np.uint64(shift)
            shift *= 2
        low_bit_mask = np.uint64((2**64 - 1) // (2**self.bits - 1))
        return self._corrected(
            1
            - np.bitwise_count(diff_bits & low_bit_mask).sum(axis=-1)
            / self.permutations
        )

    def _corrected(self, match_rate: np.ndarray | float) -> np.ndarray | float:
        p_collision = 0.5**self.bits
        return (match_rate - p_collision) / (1 - p_collision)

    def lowest_plausible_estimate(self, false_negative_rate: float = 1e-7) -> float:
        """Return the estimate cutoff that misses pairs at the threshold with at most ``false_negative_rate``."""
        num_fields = self.permutations
        p_match = 1 - (1 - self.percent / 100) * (1 - 0.5**self.bits)
        pmf = (
            math.comb(num_fields, n) * p_match**n * (1 - p_match) ** (num_fields - n)
            for n in range(num_fields + 1)
        )
        min_matches = next(
            n for n, cdf in enumerate(accumulate(pmf)) if cdf > false_negative_rate
        )
        return self._corrected((min_matches - 0.5) / num_fields)

    def are_linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two sorted, non-empty sets meets the threshold."""
        intersection_size = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
