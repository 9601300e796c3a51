"""Splitting Arrow text columns into words and hashing runs of them with numpy.

Words are maximal runs of bytes other than ASCII white space (0x20 and
0x09-0x0D), taken unchanged. All functions work on one block of whole texts at
a time; ``blocks`` keeps a block near a fixed number of bytes, so memory is
bounded by that size or by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass
class Words:
    """Words of consecutive texts: text ``d`` owns words ``first[d]:first[d + 1]``."""

    data: np.ndarray  # bytes of all texts
    offsets: np.ndarray  # where each text starts in data, and the end
    start: np.ndarray  # where each word starts in data
    end: np.ndarray
    first: np.ndarray

    def last(self) -> np.ndarray:
        """For each word, the number of the word after the last one of its text."""
        return np.repeat(self.first[1:], np.diff(self.first))


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, Words]]:
    """``(row of the first text, Words)`` for runs of whole texts of about ``size`` bytes; null is empty."""
    texts = (texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts).cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        own = offsets[row : stop + 1]
        yield row, split(data[own[0] : own[-1]], own - own[0])
        row = stop


def split(data: np.ndarray, offsets: np.ndarray) -> Words:
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[True], space])[:-1] | edge[:-1]
    after = np.concatenate([space, [True]])[1:] | edge[1:]
    start = np.flatnonzero(~space & before)
    end = np.flatnonzero(~space & after) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, out=out)


_cache: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n, modulo 2**64; kept for blocks of the usual size."""
    if n > 2 * BLOCK_BYTES:
        return _powers(base, n)
    if base not in _cache:
        _cache[base] = _powers(base, 2 * BLOCK_BYTES)
    return _cache[base][: n + 1]


def run_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[s:e]`` for each pair of ``start`` and ``end``.

    Equal runs get equal hashes wherever they stand: the polynomial sum of a
    run is the difference of two prefix sums, shifted back to position zero.
    """
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values.astype(np.uint64) * powers(_BASE, len(values))[:-1], out=total[1:])
    h = (total[end] - total[start]) * powers(_INVERSE, len(values))[start]
    h += (end - start).astype(np.uint64)
    for shift, by in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h ^= h >> np.uint64(shift)
        h *= np.uint64(by)
    return h ^ (h >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    return run_hashes(words.data.astype(np.uint64) + np.uint64(1), words.start, words.end)
