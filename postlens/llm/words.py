"""Words of many texts at once, straight from Arrow string buffers.

A word is a run of characters other than space and the control characters
U+0009 to U+000D.  These are single bytes in UTF-8, so words are found on the
raw bytes of a whole batch with numpy, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text bytes worked on at a time; one longer text is taken whole.
SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_RNG = np.random.default_rng(20240229)
_BYTE_CODE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; the table of one slice's length is kept."""
    have = _powers.get(base)
    if have is not None and len(have) >= n:
        return have
    size = max(n, SLICE_BYTES)
    table = np.full(size, base, np.uint64)
    table[0] = 1
    np.multiply.accumulate(table, out=table)
    if size <= 4 * SLICE_BYTES:
        _powers[base] = table
    return table


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most SLICE_BYTES of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_bytes(batch.column(column))[1][1:]
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + SLICE_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, one after the other, and the n + 1 offsets of the texts; NULL is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.zeros(0, np.uint8)
    return data, at - at[0]


@dataclass
class Words:
    """Words of a batch in order: byte range, hash, and where each text's words start."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  #: n_texts + 1 positions into the words

    def texts(self, which: np.ndarray) -> pa.Array:
        """The named words as strings."""
        starts, n = self.starts[which], self.ends[which] - self.starts[which]
        ends = np.cumsum(n)
        data = self.data[np.repeat(starts - ends + n, n) + np.arange(n.sum())]
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        return pa.StringArray.from_buffers(len(n), pa.py_buffer(offsets), pa.py_buffer(data))


def running_hashes(data: np.ndarray) -> np.ndarray:
    """n + 1 sums from which ``between`` takes the hash of any byte range."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * _power_table(_BASE, len(data))[: len(data)], out=total[1:])
    return total


def between(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges; equal bytes have equal hashes wherever they lie."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    inverse = _power_table(_INVERSE, len(total))
    return mixed((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def words_of(texts: pa.Array, lower: bool = True, gaps: np.ndarray = _SPACE) -> Words:
    """Words of every text with a 64-bit hash each; ``lower`` folds A-Z only, ``gaps`` tells which of 256 bytes part words."""
    data, at = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = ~gaps[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    edge = at[:-1][at[:-1] < at[1:]]
    begins[edge] = inside[edge]
    last = at[1:][at[:-1] < at[1:]] - 1
    stops[last] = inside[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = between(running_hashes(data), starts, ends)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, at, "left"))
