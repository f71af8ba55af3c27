"""Shingle sets and their b-bit MinHash sketches (Li and König, "b-Bit Minwise Hashing", 2010)."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from changeledger.llm.batches import sizes_to_offsets, find_run_starts
from changeledger.llm.words import combine_hashes, hash_strings, split_words


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    With the defaults, the probability that a pair shares no band is 5e-6 exactly at the threshold
    and 6e-11 at a similarity of 0.85.
    """

    shingle_words: int = 5
    threshold_percent: int = 75
    bands: int = 32
    band_rows: int = 4
    bits: int = 4
    estimate_risk: float = 1e-6
    """The probability that a pair at the threshold is filtered out by its similarity estimate."""

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

        A text shorter than `shingle_words` yields one shingle, and a text with no words yields none.
        """
        words = split_words(pc.ascii_lower(texts))
        width = self.shingle_words
        word_counts = np.bincount(words.text, minlength=len(texts))
        starts = sizes_to_offsets(word_counts + width)
        # Zero-pad each text so that short texts still form a full shingle.
        padded = np.zeros(starts[-1] + width, np.uint64)
        positions = np.arange(len(words.text)) + width * words.text
        padded[positions] = hash_strings(words.distinct)[words.index]
        shingles = combine_hashes(*(padded[i : i + starts[-1]] for i in range(width)))
        sizes = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
        sorted_shingles = (
            np.sort(shingles[start : start + size])
            for start, size in zip(starts, sizes)
        )
        return [hashes[find_run_starts(hashes)] for hashes in sorted_shingles]

    def minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's minimum hash under every permutation, or zeros for an empty set."""
        sizes = np.array([len(hashes) for hashes in sets])
        values = np.concatenate(sets).astype(np.uint32)
        non_empty = np.flatnonzero(sizes)
        permuted = np.empty_like(values)
        starts = sizes_to_offsets(sizes)[non_empty]
        min_hashes = np.zeros((len(sets), self._permutations), np.uint32)
        for column, multiplier in enumerate(self._multipliers):
            np.multiply(values, multiplier, out=permuted)
            min_hashes[non_empty, column] = np.minimum.reduceat(permuted, starts)
        return min_hashes

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Return one key per LSH band, hashing the full minima to keep random collisions rare."""
        banded = minima.astype(np.uint64).reshape(
            len(minima), self.bands, self.band_rows
        )
        band_ids = np.arange(self.bands, dtype=np.uint64)
        return combine_hashes(*np.moveaxis(banded, 2, 0), band_ids).view(np.int64)

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low `bits` of all minima into 64-bit words, with one bit plane per bit."""
        padded = np.pad(minima, ((0, 0), (0, -self._permutations % 64)))
        planes = [np.packbits(padded >> bit & 1, axis=1) for bit in range(self.bits)]
        return np.hstack(planes).view(np.uint64)

    def estimates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the pairwise Jaccard similarity between the signatures in `left` and `right`.

        Two minima match if no bit plane differs at their position. Unequal minima still match in
        their low bits with probability 1 / 2 ** bits, so the estimate is corrected for that bias.
        """
        words_per_plane = left.shape[1] // self.bits
        mismatches = np.zeros((len(left), len(right)), np.float32)
        for word in range(words_per_plane):
            diff_bits = np.zeros(mismatches.shape, np.uint64)
            for column in range(word, left.shape[1], words_per_plane):
                diff_bits |= left[:, column, None] ^ right[None, :, column]
            mismatches += np.bitwise_count(diff_bits)
        return self._corrected(1 - mismatches / self._permutations)

    @cached_property
    def lowest_estimate(self) -> float:
        """The estimate cutoff whose false-negative rate at the threshold is at most `estimate_risk`."""
        trials = self._permutations
        similarity = self.threshold_percent / 100
        p_match = similarity + (1 - similarity) / 2**self.bits
        binomial_pmf = [
            math.comb(trials, n) * p_match**n * (1 - p_match) ** (trials - n)
            for n in range(trials + 1)
        ]
        min_matches = np.searchsorted(np.cumsum(binomial_pmf), self.estimate_risk)
        return self._corrected((min_matches - 0.5) / trials)

    def _corrected(self, match_rate):
        p_collision = 2.0**-self.bits
        return (match_rate - p_collision) / (1 - p_collision)

    @property
    def _permutations(self) -> int:
        return self.bands * self.band_rows

    @cached_property
    def _multipliers(self) -> np.ndarray:
        # Multiplying by an odd number permutes the 32-bit integers.
        seeds = np.arange(1, self._permutations + 1, dtype=np.uint64)
        return combine_hashes(seeds).astype(np.uint32) | np.uint32(1)
