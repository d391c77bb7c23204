"""NumPy utilities for processing batches of variable-length texts within a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten ranges into two arrays: each element's range index and its value."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return range_indices, np.arange(len(range_indices)) + np.repeat(
        starts - counts_to_offsets(counts)[:-1], counts
    )


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


class HashIndex:
    """Lookup index over a fixed array of uniformly distributed hashes, which may contain duplicates."""

    def __init__(self, hashes: np.ndarray):
        self.order = np.argsort(hashes, kind="stable")
        self._sorted = hashes[self.order]
        # Nearly all probes miss, so a table of hash prefixes rejects them without a binary search.
        prefix_bits = min(len(hashes).bit_length() + 6, 24)
        self._shift = np.uint64(64 - prefix_bits)
        self._present = np.zeros(1 << prefix_bits, bool)
        self._present[hashes >> self._shift] = True

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of the matching probes, with the start and length of each one's range in ``order``."""
        candidates = np.flatnonzero(
            self._present[(probes >> self._shift).view(np.int64)]
        )
        starts = np.searchsorted(self._sorted, probes[candidates], "left")
        counts = np.searchsorted(self._sorted, probes[candidates], "right") - starts
        found = counts > 0
        return candidates[found], starts[found], counts[found]
