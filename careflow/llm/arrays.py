"""Text columns as byte arrays: words and their hashes for a whole Arrow batch at once.

A word is a run of bytes other than space and \\t \\n \\v \\f \\r. Hashes are polynomials modulo 2**64
over a fixed random value per byte, so any substring's hash is a difference of two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20  # text handled at once; one longer text is a chunk of its own

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_MARK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class RollingHash:
    """Hashes of substrings of one byte array; equal substrings hash alike wherever they stand."""

    def __init__(self, seed: int) -> None:
        rng = np.random.Generator(np.random.PCG64(seed))
        self.values = rng.integers(1, 2**63, 256, dtype=np.uint64)
        self.base = int(rng.integers(1, 2**61)) * 8 + 5
        self.inverse = pow(self.base, -1, 2**64)

    @lru_cache(maxsize=2)
    def _powers(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        out = []
        for base in (self.base, self.inverse):
            p = np.full(size, base, dtype=np.uint64)
            p[0] = 1
            out.append(np.multiply.accumulate(p))
        return out[0], out[1]

    def sums(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums over `data` and the inverse powers that `between` needs."""
        up, down = self._powers(1 << max(20, int(len(data)).bit_length()))
        total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.values[data] * up[: len(data)], out=total[1:])
        return total, down

    @staticmethod
    def between(sums: tuple[np.ndarray, np.ndarray], start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each substring [start, end)."""
        total, down = sums
        return mixed((total[end] - total[start]) * down[start])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


WORD_HASH = RollingHash(11)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all values in a row, and where each value starts and ends (null: empty)."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[column.offset: column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]: at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def chunks(batches: Iterable[pa.RecordBatch], text: str,
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds at most `limit` bytes of text, or a single row."""
    for batch in batches:
        ends = text_bytes(batch.column(text))[1]
        row = 0
        while row < batch.num_rows:
            last = int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1
            last = min(max(last, row + 1), batch.num_rows)
            yield batch.slice(row, last - row)
            row = last


@dataclass
class Words:
    """The words of a chunk in order: their hashes, their rows, and the first word of each row."""

    hashes: np.ndarray
    rows: np.ndarray
    first: np.ndarray  # one longer than the rows: row r has words first[r]:first[r + 1]


def words(column: pa.Array, lower: bool = False, marks: bool = True) -> Words:
    """The words of each value; `lower` turns A-Z small, and without `marks` ASCII punctuation parts words."""
    data, at = text_bytes(column)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~(_SPACE if marks else _MARK)[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]  # a word ends where its text does
    starts[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashes = WORD_HASH.between(WORD_HASH.sums(data), start, end)
    first = np.searchsorted(start, at)
    return Words(hashes, np.repeat(np.arange(len(at) - 1), np.diff(first)), first)


def ngrams(w: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of each run of `n` words within one row."""
    count = len(w.hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        total = total * np.uint64(0x9E3779B97F4A7C15) + w.hashes[i: i + count]
    whole = w.rows[:count] == w.rows[n - 1:]
    return mixed(total[whole]), w.rows[:count][whole]
