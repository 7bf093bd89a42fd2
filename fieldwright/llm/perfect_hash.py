"""Minimal perfect hashing of 128-bit keys using cascaded bit arrays (Limasset et al., SEA 2017)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from fieldwright.llm.texts import prefix_sums

# Bits allocated per remaining key at each level, for about 3.3 bits per key overall.
_BITS_PER_KEY = 2
# The increment and the two multipliers of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class PerfectHash:
    """Maps n known keys to slots 0 through n - 1. Each key is a row of two uint64 values.

    A key sets one bit, in the first level where it has no collision. Its slot is the rank of that
    bit, i.e. the number of set bits before it. `bits` holds all levels concatenated, and
    `level_words` gives the length of each level in 64-bit words.
    """

    def __init__(self, level_words: Sequence[int], bits: np.ndarray) -> None:
        self.level_words, self.bits = level_words, bits
        self._set_before = prefix_sums(np.bitwise_count(bits))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        if len(np.unique(keys, axis=0)) < len(keys):
            raise ValueError("the keys of a perfect hash must be distinct")
        levels = []
        while len(keys):
            n_words = len(keys) * _BITS_PER_KEY // 64 + 1
            positions = _bit_positions(keys, len(levels), n_words)
            is_unique = np.bincount(positions, minlength=64 * n_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        return cls(
            [len(level) for level in levels],
            np.concatenate([np.zeros(0, "<u8"), *levels]),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to -1 or collides with a known key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, n_words in enumerate(self.level_words):
            word_idx, bit_idx = np.divmod(
                _bit_positions(keys[pending], level, n_words) + 64 * word_offset, 64
            )
            mask = np.uint64(1) << bit_idx.astype(np.uint64)
            is_set = self.bits[word_idx] & mask != 0
            rank = self._set_before[word_idx] + np.bitwise_count(
                self.bits[word_idx] & (mask - 1)
            )
            slots[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
            word_offset = word_offset + n_words
        return slots


def _bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    seed = np.uint64(level * _STEP % 2**64)
    return (
        _mix_bits(_mix_bits(keys[:, 0] + seed) ^ keys[:, 1]) % (64 * n_words)
    ).astype(np.int64)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values = (values ^ (values >> shift)) * multiplier
    return values ^ (values >> 31)
