"""Hash the words of whole texts, a column of texts at a time.

A word is a run of bytes other than space and ``\\x09``-``\\x0D``. Its 64-bit hash is a
polynomial over its bytes, so all words of a text column come from a few NumPy passes
over the column's buffer instead of one Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True


def _byte_values(lower: bool) -> np.ndarray:
    values = np.arange(1, 257, dtype=np.uint64)
    if lower:
        values[ord("A"):ord("Z") + 1] += np.uint64(32)
    values[_WHITE] = 0
    return values


_VALUES = {lower: _byte_values(lower) for lower in (False, True)}


class _Tables(dict):
    """Tables kept by the process that made them; functions sent to executors leave them behind."""

    def __reduce__(self):
        return _Tables, ()


_POWERS = _Tables()


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; the usual block's table is kept."""
    if n <= BLOCK_BYTES and base in _POWERS:
        return _POWERS[base][:n]
    table = np.full(max(n, BLOCK_BYTES), base, np.uint64)
    table[0] = 1
    np.multiply.accumulate(table, out=table)
    if n <= BLOCK_BYTES:
        _POWERS[base] = table
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def pieces(batch: pa.RecordBatch, size: int, column: str = "text") -> Iterator[pa.RecordBatch]:
    """A batch in pieces of at most about ``size`` bytes of text; a longer text is a piece of its own."""
    ends = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        last = max(int(np.searchsorted(ends, before + size, "right")), first + 1)
        yield batch.slice(first, last - first)
        first = last


class Words(NamedTuple):
    """The words of consecutive texts, in order."""

    first: int           # row of the block's first text
    rows: int            # texts in the block
    row: np.ndarray      # each word's text, counted from ``first``
    hash: np.ndarray     # uint64
    start: np.ndarray    # byte offsets into ``data``
    end: np.ndarray
    data: np.ndarray     # the block's bytes


def text_words(texts: pa.Array, lower: bool = True) -> Iterator[Words]:
    """Words of a column of texts, block by block; a null text has none.

    ``lower`` lower-cases A-Z only.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = texts.buffers()[2]
    data = np.frombuffer(whole, np.uint8) if whole is not None and whole.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        block = data[offsets[first]:offsets[last]]
        yield _hash_block(first, block, offsets[first:last + 1] - offsets[first], lower)
        first = last


def _hash_block(first: int, block: np.ndarray, offsets: np.ndarray, lower: bool) -> Words:
    rows = len(offsets) - 1
    solid = ~_WHITE[block]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    bounds = offsets[:-1][offsets[:-1] < len(block)]
    begins[bounds] = solid[bounds]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:]
    closing = offsets[1:][offsets[1:] > 0] - 1
    ends[closing] = solid[closing]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    if not len(start):
        none = np.zeros(0, np.int64)
        return Words(first, rows, none, none.astype(np.uint64), none, none, block)
    weighted = _VALUES[lower][block]
    weighted *= _powers(_BASE, len(block))
    hashes = np.add.reduceat(weighted, start) * _powers(_INVERSE, len(block))[start]
    row = np.searchsorted(offsets[1:], start, "right")
    return Words(first, rows, row, mix(hashes), start, end, block)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words inside one text, with the index of its first word."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for j in range(size):
        total *= np.uint64(_BASE)
        total += words.hash[j:n + j]
    inside = np.flatnonzero(words.row[:n] == words.row[size - 1:])
    return mix(total[inside]), inside


def row_bounds(row: np.ndarray, rows: int) -> np.ndarray:
    """Where each of ``rows`` texts begins in a sorted array of text numbers, and where the last ends."""
    return np.searchsorted(row, np.arange(rows + 1))
