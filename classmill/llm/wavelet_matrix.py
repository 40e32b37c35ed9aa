"""Wavelet matrix for rank and select queries on any range of a sequence without scanning it.

Stores one bit vector per symbol bit, with the sequence stably partitioned by that bit between levels (Claude,
Navarro and Ordóñez, "The wavelet matrix", 2015). All queries are vectorized over arrays of ranges.
"""

from collections.abc import Collection

import numpy as np

WORD_BITS = 64


class _BitVector:
    """Packed bit vector that stores the cumulative popcount before each word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._ones_before_word = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self._n_zeros = len(bits) - int(popcounts.sum())

    def descend(self, positions: np.ndarray, bit: int) -> np.ndarray:
        """Map each position to the next level, within the partition of symbols that have the given bit."""
        word_idx, bit_offset = np.divmod(positions, WORD_BITS)
        low_bits_mask = (np.uint64(1) << bit_offset.astype(np.uint64)) - np.uint64(1)
        n_ones = self._ones_before_word[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_bits_mask
        )
        return self._n_zeros + n_ones if bit else positions - n_ones


class WaveletMatrix:
    """Index over a sequence of `n_bits`-bit symbols, using two bits of storage per input bit."""

    def __init__(self, symbols: np.ndarray, n_bits: int):
        self._levels = {}
        for level in reversed(range(n_bits)):
            is_set = symbols & (1 << level) != 0
            self._levels[level] = _BitVector(is_set)
            if level:
                symbols = np.concatenate([symbols[~is_set], symbols[is_set]])

    def rank(
        self, symbols: Collection[int], starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Count the occurrences of `symbols` in each half-open range `[start, end)`."""
        counts = np.zeros(len(starts), np.int64)
        for symbol in symbols:
            bounds = np.stack([starts, ends])
            for level, bits in self._levels.items():
                bounds = bits.descend(bounds, symbol >> level & 1)
            counts += bounds[1] - bounds[0]
        return counts

    def select(
        self,
        symbols: Collection[int],
        starts: np.ndarray,
        ends: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Binary search each range for the first position where `rank` reaches the count, defaulting to its end."""
        low, high = starts, ends
        while (is_active := low < high).any():
            middle = (low + high) // 2
            is_below_target = is_active & (self.rank(symbols, starts, middle) < counts)
            low = np.where(is_below_target, middle + 1, low)
            high = np.where(is_below_target, high, middle)
        return low
