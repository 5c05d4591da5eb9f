"""Vectorised word splitting and hashing over Arrow text columns.

A word is a run of bytes other than the space and the control characters tab
to carriage return.  Those separators are single bytes that never occur inside
a longer UTF-8 character, so texts are split and hashed as bytes.  All
functions work on slices of a batch that hold about half a megabyte of text (or one
longer text), which keeps the working arrays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

#: Which bytes separate words, and which separate runs of letters (all bytes above 127 count as letters).
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
NOT_LETTERS = np.ones(256, dtype=bool)
NOT_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
# A random 64-bit value for each byte, and the odd bases of the rolling hashes.
_BYTE_VALUE = np.random.default_rng(20_011).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xC2B2AE3D27D4EB4F


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_table(base: int, size: int) -> np.ndarray:
    table = np.full(size, base, dtype=np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table, out=table)


_usual_powers = lru_cache(maxsize=8)(lambda base: _power_table(base, 2 * SLICE_BYTES))


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1, modulo 2^64; only tables of the usual size are kept."""
    return _usual_powers(base)[:n] if n <= 2 * SLICE_BYTES else _power_table(base, n)


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of a text column: first row, row after the last, their bytes, and byte offsets.

    ``offsets`` has one entry more than there are rows.  A null text is empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, where, data = texts.buffers()
    n = len(texts)
    if n == 0:
        return
    offsets = np.frombuffer(where, dtype=np.int64 if wide else np.int32)[texts.offset:texts.offset + n + 1]
    offsets = offsets.astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(n, max(first + 1, last))
        yield first, last, raw[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


class SpanHash:
    """64-bit hashes of any byte spans of ``data``; equal spans have equal hashes."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        values = _BYTE_VALUE[_LOWER[data]] if lower else _BYTE_VALUE[data]
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values * _powers(_BYTE_BASE, len(data)), out=self.sums[1:])
        self.back = _powers(pow(_BYTE_BASE, -1, 1 << 64), len(data) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start])


class Words:
    """The words of a slice of texts: byte spans, 64-bit hashes and where each text's words lie.

    The words of text i are ``first[i]`` to ``first[i + 1] - 1``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False,
                 separators: np.ndarray = SPACES):
        inside = ~separators[data]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        edges = offsets[:-1][offsets[:-1] < len(data)]
        opens[edges] = inside[edges]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        edges = offsets[1:][offsets[1:] > 0] - 1
        closes[edges] = inside[edges]
        self.start = np.flatnonzero(opens)
        self.end = np.flatnonzero(closes) + 1
        self.spans = SpanHash(data, lower)
        self.hash = self.spans.of(self.start, self.end)
        self.first = np.searchsorted(self.start, offsets)

    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``length`` words, and which of them lie in one text.

        Both arrays have an entry for each word, the start of its window.
        """
        n = len(self.hash)
        sums = np.zeros(n + length + 1, dtype=np.uint64)
        np.cumsum(self.hash * _powers(_WORD_BASE, n), out=sums[1:n + 1])
        sums[n + 1:] = sums[n]
        back = _powers(pow(_WORD_BASE, -1, 1 << 64), n + 1)
        hashes = mix((sums[length:length + n] - sums[:n]) * back[:n])
        whole = np.arange(n) + length <= np.repeat(self.first[1:], self.counts())
        return hashes, whole
