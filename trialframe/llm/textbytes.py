"""Whole texts as flat byte arrays inside Arrow batches.

Workers handle a batch of texts as one buffer of UTF-8 bytes with offsets, so hashing,
splitting and table look-ups are array operations over the bytes instead of loops over texts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Texts are handled in slices of about this many bytes, which bounds a worker's memory.
SLICE_BYTES = 2_000_000

_ODD = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_ODD, -1, 1 << 64)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch, each with about ``limit`` bytes of text; a longer text is alone."""
    if not batch.num_rows:
        return
    ends = flat(batch.column(column))[1][1:]
    start = 0
    while start < batch.num_rows:
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string or binary column; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, at, data = column.buffers()
    n = len(column)
    if not n or data is None:
        return np.zeros(0, np.uint8), np.zeros(n + 1, np.int64)
    offsets = np.frombuffer(at, np.int64 if wide else np.int32)[column.offset:column.offset + n + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of a well-known public hash)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    """base**0, ..., base**(n - 1) modulo 2**64, by doubling."""
    out = np.ones(max(n, 1), np.uint64)
    if n > 1:
        out[1] = base
    have, step = 2, pow(base, 2, 1 << 64)
    while have < n:
        more = min(have, n - have)
        out[have:have + more] = out[:more] * np.uint64(step)
        have, step = have + more, pow(step, 2, 1 << 64)
    return out[:n]


class SpanHashes:
    """64-bit hashes of any spans of one byte buffer, in constant time per span.

    Equal spans have equal hashes wherever they stand. Bytes are first replaced by random
    64-bit values, then summed with powers of an odd number; the sum of a span is a
    difference of two running sums, moved back to position 0.
    """

    _VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self._VALUES[data] * _powers(_ODD, n), out=self.sums[1:])
        self.back = _powers(_INVERSE, n + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self.sums[ends] - self.sums[starts]) * self.back[starts]
        return mix(raw ^ ((ends - starts).astype(np.uint64) * np.uint64(_ODD)))


def gather(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the concatenated spans [start, start + length), and the offsets of each span in them."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1]), offsets


class HashTable:
    """Fixed map from 64-bit keys to int32 values with array look-ups (open addressing)."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        bits = max(4, int(np.ceil(np.log2(max(len(keys), 1) * 4))))
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.zeros(1 << bits, np.uint64)
        self.values = np.full(1 << bits, -1, np.int32)
        self.probes = 1
        left = np.arange(len(keys))
        slot = self._home(keys)
        while len(left):
            free = self.values[slot[left]] < 0
            first = left[free][np.unique(slot[left[free]], return_index=True)[1]]
            self.keys[slot[first]], self.values[slot[first]] = keys[first], values[first]
            done = np.zeros(len(keys), bool)
            done[first] = True
            left = left[~done[left]]
            if len(left):
                slot[left] = (slot[left] + 1) & self.mask
                self.probes += 1

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(_ODD)) >> self.shift).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Value of each key, -1 where it is not in the map."""
        slot = self._home(keys)
        out = np.where(self.keys[slot] == keys, self.values[slot], -1)
        left = np.flatnonzero((out < 0) & (self.values[slot] >= 0))
        for _ in range(self.probes - 1):
            if not len(left):
                break
            slot = (slot[left] if len(slot) != len(left) else slot) + 1 & self.mask
            hit = self.keys[slot] == keys[left]
            out[left] = np.where(hit, self.values[slot], -1)
            more = ~hit & (self.values[slot] >= 0)
            left, slot = left[more], slot[more]
        return out
