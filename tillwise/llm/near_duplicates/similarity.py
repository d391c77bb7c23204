"""Task-local computation of weighted shingles, ProbMinHash signatures (Ertl, 2020) and exact similarity.

A text is represented as a probability distribution over its shingles, weighted by frequency. The probability Jaccard
similarity (Moulton and Jiang, 2018) compares two such distributions; without repeated shingles it is plain Jaccard.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillwise.functions.hashing import GOLDEN_GAMMA, mix64
from tillwise.llm.arrays import counts_to_offsets, expand_ranges
from tillwise.llm.words import TokenizedTexts, plain_words

# Two fields are packed into 64 bits: a text index and a shingle hash, or a register and an inter-arrival time.
_SHORT_BITS = np.uint64(20)
_LONG_BITS = np.uint64(44)
_LONG_MASK = np.uint64((1 << 44) - 1)
# Prevents floating-point error from rejecting a similarity that equals the threshold.
_ROUNDING_TOLERANCE = 1e-9
# With more common shingles than this, bits collide, which only loosens the upper bound.
_BITMAP_BITS = 8192


@dataclass(frozen=True)
class Shingles:
    """Flat arrays of each text's distinct shingles, with their text index and relative frequency in that text."""

    hashes: np.ndarray
    shares: np.ndarray
    texts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> Shingles:
        """Shingle whole texts. A text shorter than ``shingle_words`` has one shingle, or none if it has no words."""
        words = plain_words(texts)
        offsets = counts_to_offsets(words.counts + shingle_words)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[expand_ranges(offsets[:-1], words.counts)[1]] = words.hashes
        totals = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        text_ids, starts = expand_ranges(offsets[:-1], totals)
        hashes = TokenizedTexts(padded, offsets).grams(range(shingle_words))[starts]
        keys, counts = np.unique(
            (text_ids.view(np.uint64) << _LONG_BITS) | (hashes & _LONG_MASK),
            return_counts=True,
        )
        text_ids = (keys >> _LONG_BITS).view(np.int64)
        return cls(
            keys & _LONG_MASK,
            counts / totals[text_ids],
            text_ids,
            np.searchsorted(text_ids, np.arange(len(offsets))),
        )

    def signatures(self, size: int) -> np.ndarray:
        """Compute ``size`` registers per text; two texts match in each with probability equal to their similarity.

        Each shingle generates arrivals at random registers, as a Poisson process seeded by its hash with its weight
        as the rate, and each register keeps the first shingle to arrive. A shingle stops once its arrival time exceeds
        its text's largest first-arrival time, so most generate one or two arrivals rather than one per register.
        """
        min_times = np.full((len(self.bounds) - 1) * size, np.inf)
        selected_hashes = np.zeros(len(min_times), np.uint64)
        active = np.arange(len(self.hashes))
        last_times = np.zeros(len(self.hashes))
        n_steps = 0
        while len(active):
            steps = np.arange(n_steps + 1, max(2 * n_steps, 1) + 1, dtype=np.uint64)[
                :, None
            ]
            random_bits = mix64(self.hashes[active] + GOLDEN_GAMMA * steps)
            intervals = -np.log(
                ((random_bits & _LONG_MASK).view(np.int64) + 0.5)
                / (int(_LONG_MASK) + 1)
            )
            times = last_times + np.cumsum(intervals, axis=0) / self.shares[active]
            register_offsets = (
                (random_bits >> _LONG_BITS) * np.uint64(size)
            ) >> _SHORT_BITS
            registers = (
                self.texts[active] * size + register_offsets.view(np.int64)
            ).ravel()
            np.minimum.at(min_times, registers, times.ravel())
            first_arrivals = np.flatnonzero(min_times[registers] == times.ravel())
            selected_hashes[registers[first_arrivals]] = self.hashes[
                active[first_arrivals % len(active)]
            ]
            still_active = (
                times[-1] < min_times.reshape(-1, size).max(axis=1)[self.texts[active]]
            )
            active = active[still_active]
            last_times = times[-1][still_active]
            n_steps = n_steps + len(steps)
        return selected_hashes.reshape(-1, size)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding parameters for near-duplicate detection.

    A pair with similarity s shares a band with probability 1 - (1 - s^rows)^bands: by default 99.93% at s = 0.8.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    rows: int = 6

    def buckets(self, texts: pa.Array) -> pa.Array:
        """Return each text's LSH bucket keys, one per signature band. Texts without words get an empty list."""
        shingles = Shingles.of(texts, self.shingle_words)
        has_words = np.diff(shingles.bounds) > 0
        registers = shingles.signatures(self.bands * self.rows)[has_words]
        positional_hashes = mix64(
            registers
            + GOLDEN_GAMMA * np.arange(self.bands * self.rows, dtype=np.uint64)
        )
        keys = positional_hashes.reshape(-1, self.rows).sum(axis=1).view(np.int64)
        return pa.ListArray.from_arrays(
            counts_to_offsets(has_words * self.bands).astype(np.int32), keys
        )

    def merge_classes(
        self, texts: pa.Array, buckets: np.ndarray, class_ids: np.ndarray
    ) -> np.ndarray:
        """Merge the classes of texts that share a bucket and meet the threshold, keeping the lowest class id.

        Skips pairs that are already in the same class or are pruned by a cheap upper bound.
        """
        comparator = _TileComparator(Shingles.of(texts, self.shingle_words))
        threshold = self.threshold - _ROUNDING_TOLERANCE
        candidates = np.flatnonzero(comparator.common_shares >= threshold)
        class_ids = class_ids.copy()
        for start, text in enumerate(candidates[:-1], 1):
            others = candidates[start:][
                class_ids[candidates[start:]] != class_ids[text]
            ]
            others = others[comparator.upper_bounds(text, others) >= threshold]
            for other in others[(buckets[others] == buckets[text]).any(axis=1)]:
                low, high = sorted(class_ids[[text, other]])
                if low < high and comparator.similarity(text, other) >= threshold:
                    class_ids[class_ids == high] = low
        return class_ids


class _TileComparator:
    """Compares the texts of one tile, using a bitmap per text of its common shingles (those in multiple texts)."""

    def __init__(self, shingles: Shingles):
        n_texts = len(shingles.bounds) - 1
        self._shingles = shingles
        _, term_ids, doc_freqs = np.unique(
            shingles.hashes, return_inverse=True, return_counts=True
        )
        common = np.flatnonzero(doc_freqs[term_ids] > 1)
        text_ids = shingles.texts[common]
        bits = np.cumsum(doc_freqs > 1)[term_ids[common]] % _BITMAP_BITS
        self.common_shares = np.bincount(text_ids, shingles.shares[common], n_texts)
        self._least_shares = np.ones(n_texts)
        np.minimum.at(self._least_shares, text_ids, shingles.shares[common])
        bit_matrix = np.zeros((n_texts, (bits.max(initial=0) // 64 + 1) * 64), bool)
        bit_matrix[text_ids, bits] = True
        self._bitmaps = np.packbits(bit_matrix, axis=1).view(np.uint64)
        self._n_bits = bit_matrix.sum(axis=1)

    def upper_bounds(self, text: int, others: np.ndarray) -> np.ndarray:
        """Return an upper bound on the similarity between ``text`` and each of ``others``.

        Each bit set for only one text implies at least one unshared shingle, which bounds the probability mass the
        two texts have in common. Their similarity would be highest if all of that mass were on a single shingle.
        """
        n_shared_bits = np.bitwise_count(
            self._bitmaps[others] & self._bitmaps[text]
        ).sum(axis=1)
        text_mass, other_mass = (
            self.common_shares[side]
            - (self._n_bits[side] - n_shared_bits) * self._least_shares[side]
            for side in (text, others)
        )
        return (
            text_mass
            * other_mass
            / np.maximum(
                text_mass + other_mass - text_mass * other_mass, _ROUNDING_TOLERANCE
            )
        )

    def similarity(self, text: int, other: int) -> float:
        """Return the exact probability Jaccard similarity of two texts."""
        offsets = self._shingles.bounds
        hashes = self._shingles.hashes
        probs = self._shingles.shares
        left, right = (
            slice(offsets[side], offsets[side + 1]) for side in (text, other)
        )
        _, left_idx, right_idx = np.intersect1d(
            hashes[left], hashes[right], assume_unique=True, return_indices=True
        )
        return probability_jaccard(probs[left][left_idx], probs[right][right_idx])


def probability_jaccard(probs: np.ndarray, other: np.ndarray) -> float:
    """Compute the similarity of two distributions from aligned probabilities that cover all their shared elements."""
    shared = np.flatnonzero((probs > 0) & (other > 0))
    shared = shared[np.argsort(probs[shared] / other[shared])]
    probs, other = probs[shared], other[shared]
    # When both are normalized by a given element, ``probs`` is larger at later elements and ``other`` at earlier ones.
    mass_after = 1 - np.cumsum(probs) + probs
    mass_before = 1 - other.sum() + np.cumsum(other) - other
    return float(np.sum(1 / (mass_after / probs + mass_before / other)))
