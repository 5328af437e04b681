"""Words of many texts as flat NumPy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Texts arrive as Arrow string columns, whose bytes
already lie side by side, so words, their hashes and the hashes of word windows
are computed for a whole block of texts at once, without a Python loop over
words. Temporary arrays are bounded by SLICE_BYTES, not by the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21
SLICE_BYTES = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = {b: np.ones(1, np.uint64) for b in (_BASE, _INVERSE)}


def _powers_of(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def hash_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of values[s:e] for each range; equal content gives an equal hash."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _powers_of(_BASE, len(values)), out=sums[1:])
    h = (sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(values))[starts]
    return mix(h + (ends - starts).astype(np.uint64))


@dataclass
class Block:
    """Some consecutive texts of a batch; null texts are empty."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self) -> Words:
        """All words, in order; texts end words even where no white space does."""
        starts, ends, hashes = [], [], []
        at, size = 0, len(self.data)
        while at < size:
            to = min(size, at + SLICE_BYTES)
            while to < size and not IS_SPACE[self.data[to]]:
                rest = np.flatnonzero(IS_SPACE[self.data[to : to + SLICE_BYTES]])
                to = min(size, to + (int(rest[0]) if len(rest) else SLICE_BYTES))
            part = self.data[at:to]
            inside = np.zeros(len(part) + 2, bool)
            np.logical_not(IS_SPACE[part], out=inside[1:-1])
            step = np.flatnonzero(inside[1:] != inside[:-1])
            s, e = step[::2], step[1::2]
            cuts = self.offsets[(self.offsets > at) & (self.offsets < to)] - at
            cuts = np.unique(cuts)
            cuts = cuts[(inside[cuts]) & (inside[cuts + 1])]
            if len(cuts):
                s, e = np.sort(np.concatenate([s, cuts])), np.sort(np.concatenate([e, cuts]))
            starts.append(s + at)
            ends.append(e + at)
            hashes.append(hash_ranges(part, s, e))
            at = to
        none = np.zeros(0, np.int64)
        s = np.concatenate(starts) if starts else none
        bounds = np.searchsorted(s, self.offsets)
        return Words(s, np.concatenate(ends) if ends else none, np.concatenate(hashes) if hashes else none.astype(np.uint64), bounds)


@dataclass
class Words:
    """Byte ranges and hashes of words; the words of text i are bounds[i]:bounds[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def texts(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window of ``size`` words that lies in one text."""
        text = self.texts()
        first = np.flatnonzero(text[size - 1 :] == text[: len(text) - size + 1]) if len(text) >= size else np.zeros(0, np.int64)
        return first, hash_ranges(self.hashes, first, first + size)


def blocks(column: pa.Array, most: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split an Arrow string column into runs of texts of about ``most`` bytes; a longer text stands alone."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + n + 1] if n else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        to = min(to, n)
        yield Block(at, whole[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def sum_by(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of values[bounds[i]:bounds[i + 1]]; an empty range gives 0."""
    sums = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]
