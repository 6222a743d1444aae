"""A minimal perfect hash: distinct keys get the numbers 0 to n - 1 without storing a table of them."""

from __future__ import annotations

import numpy as np

from dwelltide.llm.blocks import mix


class KeyIndex:
    """Numbers distinct 64-bit keys by levels of bit sets.

    A key's bit on a level is set when no other key left falls on it; keys that
    collide go on to the next, smaller level. The number of a key is the count of
    set bits before its own, about 4 bits a key in all. ``keys`` in that order
    verify every lookup, so that unknown keys are told apart.
    """

    def __init__(self, keys: np.ndarray) -> None:
        left, self.sizes, levels = keys.astype(np.int64), [], []
        while len(left):
            size = (2 * len(left) // 64 + 1) * 64
            at = self._bit(left, size)
            alone = np.bincount(at, minlength=size)[at] == 1
            bits = np.zeros(size, bool)
            bits[at[alone]] = True
            levels.append(np.packbits(bits, bitorder="little").view(np.uint64))
            self.sizes.append(size)
            left = left[~alone]
        self.words = np.concatenate(levels) if levels else np.zeros(0, np.uint64)
        set_bits = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(set_bits) - set_bits
        self.keys = np.zeros(len(keys), np.int64)
        self.keys[self._number(keys.astype(np.int64))] = keys

    def _bit(self, keys: np.ndarray, size: int, level: int | None = None) -> np.ndarray:
        seed = np.uint64(len(self.sizes) if level is None else level)
        return (mix(mix(keys.view(np.uint64) + seed) ^ seed) % np.uint64(size)).astype(np.int64)

    def _number(self, keys: np.ndarray) -> np.ndarray:
        found, left, first = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            bit = first + self._bit(keys[left], size, level)
            word, mask = self.words[bit >> 6], np.uint64(1) << (bit & 63).astype(np.uint64)
            hit = (word & mask) != 0
            below = np.bitwise_count(word & (mask - np.uint64(1)))
            found[left[hit]] = (self.before[bit >> 6] + below)[hit]
            left, first = left[~hit], first + size
        return found

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Number of each key, -1 for keys that the index was not built from."""
        keys = keys.astype(np.int64)
        found = self._number(keys)
        known = found >= 0
        known[known] = self.keys[found[known]] == keys[known]
        return np.where(known, found, -1)
