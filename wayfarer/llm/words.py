"""Word hashing straight on the UTF-8 bytes of an Arrow string column.

Decontamination, near-duplicate search and the quality classifier all look at
runs of words.  They share these helpers, which hash every word of many texts
with a few numpy passes and never build Python strings.  Work is done in
slices of about ``SLICE_BYTES`` of text, so memory depends on the slice and the
longest single text, not on the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    for first, last in ranges:
        table[first:last + 1] = False
    return table


# Words between white space: every byte but space and the controls 9 to 13.
SPACED = _byte_set((0x20, 0x20), (0x09, 0x0D))
# Words of letters and digits: 0-9, A-Z, a-z and everything outside ASCII.
ALPHANUMERIC = _byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


@lru_cache(maxsize=4)
def _byte_values(seed: int) -> np.ndarray:
    """A random 64-bit value per byte; A-Z share the values of a-z."""
    values = np.random.default_rng(seed).integers(0, 1 << 64, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    return values


class _Powers:
    """Powers of the hash base and its inverse, grown to the longest slice seen."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def reach(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = (
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, base)]))
                for base in (_BASE, _BASE_INVERSE))
        return cls.up, cls.down


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its texts; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8), at


@dataclass
class Words:
    """Words of a few texts: byte positions, and per text the index of its first word."""

    row: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.first) - 1

    def hashes(self, seed: int = 1) -> np.ndarray:
        """One 64-bit hash per word, A-Z read as a-z."""
        up, down = _Powers.reach(len(self.data) + 1)
        total = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_byte_values(seed)[self.data] * up[:len(self.data)], out=total[1:])
        return mix((total[self.ends] - total[self.starts]) * down[self.starts])

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.texts), np.diff(self.first))


def slices(texts: pa.Array, word_bytes: np.ndarray,
           slice_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """Find the words of a column, a slice of whole texts at a time."""
    data, offsets = utf8(texts)
    row = 0
    while row < len(offsets) - 1:
        stop = int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1
        stop = min(max(stop, row + 1), len(offsets) - 1)
        own = offsets[row:stop + 1] - offsets[row]
        part = data[offsets[row]:offsets[stop]]
        inside = word_bytes[part]
        before, after = np.zeros(len(part) + 1, dtype=bool), np.zeros(len(part) + 1, dtype=bool)
        before[1:] = inside
        after[:-1] = inside
        before[own] = False  # a word never runs on from one text into the next
        after[own] = False
        starts = np.flatnonzero(inside & ~before[:-1])
        ends = np.flatnonzero(inside & ~after[1:]) + 1
        yield Words(row, part, own, starts, ends, np.searchsorted(starts, own))
        row = stop


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for every run of ``length`` words; entry i covers words i to i+length-1."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(n, np.uint64(length))
    for j in range(length):
        total = total * _STEP + hashes[j:j + n]
    return mix(total)


def whole_runs(words: Words, length: int) -> np.ndarray:
    """For every run of ``length`` words: does it lie inside one text?"""
    text = words.text_of_word()
    return text[:len(text) - length + 1] == text[length - 1:] if len(text) >= length \
        else np.zeros(0, dtype=bool)
