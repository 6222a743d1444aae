"""Texts of an Arrow batch as NumPy arrays of words, and hashes of word sequences.

A word is a maximal run of bytes other than space and ``\\x09``-``\\x0D``. All
functions work on whole blocks of texts at once; no word becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
#: ASCII signs other than letters and digits, for texts compared without punctuation.
PUNCTUATION = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_random = np.random.default_rng(20)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int) -> None:
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = n + n // 4
            steps = np.full(size, self.base, dtype=np.uint64)
            back = np.full(size, self.inverse, dtype=np.uint64)
            steps[0] = back[0] = 1
            self.up, self.down = np.cumprod(steps), np.cumprod(back)
        return self.up[:n], self.down[:n]


_BYTES = _Powers(0x9E3779B97F4A7C15)
_WORDS = (_Powers(0xC2B2AE3D27D4EB4F), _Powers(0xD6E8FEB86659FD93))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = BLOCK_BYTES,
           max_rows: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch where its texts reach ``max_bytes``; one longer text stays whole."""
    sizes = np.asarray(pc.binary_length(batch.column(column)).fill_null(0), dtype=np.int64)
    total, start = np.cumsum(sizes), 0
    while start < batch.num_rows:
        done = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, done + max_bytes, "right")))
        end = min(end, start + max_rows)
        yield batch.slice(start, end - start)
        start = end


@dataclass
class Words:
    """Words of several texts. ``first[i]:first[i + 1]`` are those of text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    text_at: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, between: np.ndarray = _SPACE) -> "Words":
        """Cut texts at the bytes that ``between`` marks, white space unless given."""
        texts = pa.concat_arrays([texts.fill_null("")])
        wide = pa.types.is_large_string(texts.type)
        offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
        offsets = offsets[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
        body = texts.buffers()[2]
        data = np.frombuffer(body, np.uint8)[offsets[0]: offsets[-1]] if body else np.zeros(0, np.uint8)
        offsets = offsets - offsets[0]
        word = np.zeros(len(data) + 2, dtype=bool)
        word[1:-1] = ~between[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[offsets] = True
        starts = np.flatnonzero(word[1:] & (~word[:-1] | edge))
        ends = np.flatnonzero(word[:-1] & (~word[1:] | edge))
        return cls(data, starts, ends, np.searchsorted(starts, offsets), offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """Number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each word's bytes; ``fold_case`` reads A-Z as a-z."""
        up, down = _BYTES.upto(len(self.data) + 1)
        codes = (_FOLDED_CODES if fold_case else _BYTE_CODES)[self.data]
        total = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(codes * up[:-1], out=total[1:])
        return mix((total[self.ends] - total[self.starts]) * down[self.starts])


def sequence_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                    variant: int = 0) -> np.ndarray:
    """Hash of the word sequence ``hashes[start:end]`` for each pair of bounds.

    ``variant`` 0 and 1 are independent of each other; together they make a
    128-bit fingerprint.
    """
    up, down = _WORDS[variant].upto(len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def window_starts(words: Words, length: int) -> np.ndarray:
    """Positions in the block where ``length`` consecutive words of one text start."""
    at = np.arange(len(words.starts))
    return at[at + length <= np.repeat(words.first[1:], words.counts)]


_CLASS = np.arange(256, dtype=np.uint64) + np.uint64(10)
_CLASS[128:] = _CLASS[97:123] = 1
_CLASS[65:91] = 2
_CLASS[48:58] = 3


def shape_hashes(words: Words, hashes: np.ndarray) -> np.ndarray:
    """A hash of how each word is written: runs of small letters (and all letters
    outside ASCII), capitals and digits count as one sign each, other signs as
    themselves. A word equal to the one before it, by ``hashes``, has a shape of
    its own."""
    kinds = _CLASS[words.data]
    new = np.ones(len(kinds), dtype=bool)
    new[1:] = kinds[1:] != kinds[:-1]
    new[words.starts] = True
    at = np.concatenate([[0], np.cumsum(new)])
    shapes = sequence_hashes(mix(kinds[new]), at[words.starts], at[words.ends])
    again = np.zeros(len(hashes), dtype=bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (words.owner[1:] == words.owner[:-1])
    shapes[again] = 7
    return shapes


def ngram_buckets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each text: its single words and word pairs (case folded),
    and sequences of one to three word shapes. Returns the texts' numbers and
    buckets below ``size``, one entry for each occurrence."""
    hashes = words.hashes(fold_case=True)
    shapes, owner = shape_hashes(words, hashes), words.owner
    owners, buckets = [], []
    for salt, (units, n) in enumerate([(hashes, 1), (hashes, 2), (shapes, 1), (shapes, 2), (shapes, 3)]):
        at = window_starts(words, n)
        grams = mix(sequence_hashes(units, at, at + n) + np.uint64(salt))
        owners.append(owner[at])
        buckets.append((grams % np.uint64(size)).astype(np.int64))
    return np.concatenate(owners), np.concatenate(buckets)
