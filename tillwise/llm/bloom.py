"""A size-bounded Bloom filter for discarding non-matching hashes before a shuffle join."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cap the filter at 2^22 64-bit words (32 MB). Exceeding its capacity only raises the false positive rate.
MAX_ADDRESS_BITS = 22
# A hash's leading bits select a word; the six-bit fields at these offsets select the bits to set in it.
_FIELD_SHIFTS = (0, 6, 12, 18)


class BloomFilter:
    """Bloom filter over a materialised DataFrame's ``hash`` column of uniform 64-bit values. Has no false negatives."""

    def __init__(self, hashes: DataFrame, max_address_bits: int = MAX_ADDRESS_BITS):
        address_bits = min(max(hashes.count().bit_length(), 1), max_address_bits)
        self._shift = 64 - address_bits
        self._words = np.zeros(1 << address_bits, np.uint64)
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in _FIELD_SHIFTS
        )
        by_address = hashes.groupBy(
            F.shiftrightunsigned("hash", self._shift).cast("int")
        )
        addresses, words = (
            by_address.agg(F.bit_or(F.expr(bitmask_sql))).toArrow().columns
        )
        self._words[addresses.to_numpy()] = words.to_numpy().view(np.uint64)

    def may_hold(self, probes: np.ndarray) -> np.ndarray:
        """Test each unsigned hash for membership: False means definitely absent, True possibly present."""
        words = self._words[probes >> self._shift]
        present = np.ones(len(probes), np.uint64)
        for shift in _FIELD_SHIFTS:
            present &= words >> (probes >> shift & 63)
        return present.astype(bool)
