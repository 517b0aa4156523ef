"""Cutting and hashing the texts of Arrow batches with numpy.

A batch of texts is one UTF-8 byte buffer plus offsets.  Words (or other units)
are found as byte ranges of that buffer and hashed together, without making a
Python string for each of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are handled in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1_000_000
# Bytes hashed at a time: the power tables of this length stay in the CPU's cache.
_BLOCK = 1 << 16
LONG = 256

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

# Bytes that separate words: space, tab, newline, vertical tab, form feed, carriage return.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# Lower case for A-Z only; other bytes stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, _BLOCK + 1)
_DOWN = _powers(_BASE_INVERSE, _BLOCK + 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one, so that every bit depends on every other."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its n+1 offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    first, last = int(offsets[0]), int(offsets[-1])
    if last == first:
        return np.zeros(0, np.uint8), offsets - first
    return np.frombuffer(column.buffers()[2], np.uint8, last - first, first), offsets - first


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about SLICE_BYTES of text (one row at least)."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1
            end = min(max(end, at + 1), batch.num_rows)
            yield batch.slice(at, end - at)
            at = end


def words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word `[^\\x20\\x09-\\x0D]+`, and for each document the
    number of words before it (n+1 values).  ``between`` tells for each byte value
    whether it separates words."""
    solid = ~between[data]
    starts = solid.copy()
    starts[1:] &= ~solid[:-1]
    inner = offsets[(offsets < len(data))]
    starts[inner] = solid[inner]  # a document's first byte never continues the one before
    ends = solid.copy()
    ends[:-1] &= ~solid[1:]
    ends[inner[inner > 0] - 1] = solid[inner[inner > 0] - 1]
    begin = np.flatnonzero(starts)
    return begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, offsets)


def hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; ranges are in order and don't overlap.

    Ranges of more than LONG bytes are hashed one by one, since sums of powers modulo 2^64
    can't tell certain long patterns apart."""
    out = np.zeros(len(begin), np.uint64)
    at = 0
    while at < len(begin):
        first = int(begin[at])
        last = max(int(np.searchsorted(end, first + _BLOCK, side="right")), at + 1)
        size = int(end[last - 1]) - first
        up, down = (_UP, _DOWN) if size <= _BLOCK else (_powers(_BASE, size + 1), _powers(_BASE_INVERSE, size + 1))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((data[first : first + size].astype(np.uint64) + np.uint64(1)) * up[:size], out=sums[1:])
        b, e = begin[at:last] - first, end[at:last] - first
        out[at:last] = (sums[e] - sums[b]) * down[b]
        at = last
    out = mix(out)
    for i in np.flatnonzero(end - begin > LONG).tolist():
        out[i] = int.from_bytes(hashlib.blake2b(data[begin[i] : end[i]].tobytes(), digest_size=8).digest())
    return out


def runs(offsets: np.ndarray) -> np.ndarray:
    """The document number of each element, from the documents' n+1 offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
