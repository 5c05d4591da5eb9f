"""CRC-32 of very many short byte spans at once.

The checksum is linear: each byte contributes a value that depends only on the
byte and on how many bytes follow it, and a constant that depends only on the
length is added.  So one table lookup per byte and one XOR over each span give
the checksums of all words of a megabyte of text.  Spans longer than the table
are folded block by block.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Distances from the end that the table covers; longer spans are folded in blocks of this size.
BLOCK = 256
#: Bytes looked up at once, which bounds the working arrays.
AT_ONCE = 1 << 20
_POLYNOMIAL = np.uint32(0xEDB88320)
_ALL = np.uint32(0xFFFFFFFF)


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Contribution of each byte by the number of bytes behind it, and the constant of each length."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = np.where(one & 1, (one >> 1) ^ _POLYNOMIAL, one >> 1)
    table = np.empty((BLOCK, 256), dtype=np.uint32)
    table[0] = one
    constant = np.empty(BLOCK + 1, dtype=np.uint32)
    constant[0] = _ALL
    for n in range(1, BLOCK + 1):
        if n < BLOCK:
            table[n] = one[table[n - 1] & 255] ^ (table[n - 1] >> 8)
        constant[n] = one[constant[n - 1] & 255] ^ (constant[n - 1] >> 8)
    return table, constant


def _contributions(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """XOR over the contributions of each span's bytes; no span is empty or longer than a block."""
    table, _ = _tables()
    out = np.empty(len(start), dtype=np.uint32)
    total = np.concatenate(([0], np.cumsum(size)))
    first = 0
    while first < len(start):
        last = max(first + 1, int(np.searchsorted(total, total[first] + AT_ONCE, side="right")) - 1)
        n, opens = size[first:last], total[first:last] - total[first]
        place = np.arange(total[last] - total[first]) - np.repeat(opens, n)
        values = table[np.repeat(n, n) - 1 - place, data[np.repeat(start[first:last], n) + place]]
        out[first:last] = np.bitwise_xor.reduceat(values, opens)
        first = last
    return out


def _advance(state: np.ndarray) -> np.ndarray:
    """The states after one more block of zero bytes: a state acts like four bytes at the block's start."""
    table, _ = _tables()
    return np.bitwise_xor.reduce([table[BLOCK - 1 - i, (state >> np.uint32(8 * i)) & 255] for i in range(4)])


def span_checksums(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Unsigned CRC-32 of ``data[start[i]:end[i]]`` for every i; spans hold one byte at least and may overlap."""
    _, constant = _tables()
    size = end - start
    # Of a long span the first block takes what full blocks leave over.
    head = (size - 1) % BLOCK + 1
    state = _contributions(data, start, head) ^ constant[head]
    left, at = np.flatnonzero(size > BLOCK), start + head
    while len(left):
        state[left] = _advance(state[left]) ^ _contributions(data, at[left], np.full(len(left), BLOCK))
        at[left] += BLOCK
        left = left[at[left] < end[left]]
    return state ^ _ALL
