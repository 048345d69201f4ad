"""Words of whole texts as arrays inside Arrow batches: where they lie, how they hash, and in which order their suffixes sort."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from trialframe.llm import textbytes as tb

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first byte, end, number of each text's first word) of all words: runs of bytes without ASCII white space."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~_SPACE[data]
    change = inside.copy()
    change[1:] ^= inside[:-1]
    cuts = offsets[1:-1]  # words end where texts meet
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[inside[cuts] & inside[cuts - 1]]
    edges = np.flatnonzero(change)
    if len(cuts):
        edges = np.sort(np.concatenate([edges, cuts, cuts]))
    return edges[::2], edges[1::2], np.searchsorted(edges[::2], offsets)


class SequenceHashes(tb.SpanHashes):
    """64-bit hashes of any spans of a sequence of 64-bit values, in constant time per span."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(tb.mix(values) * tb._powers(tb._ODD, len(values))[:len(values)], out=self.sums[1:])
        self.back = tb._powers(tb._INVERSE, len(values) + 1)


def suffix_order(codes: np.ndarray, ends: np.ndarray, longest: int) -> np.ndarray:
    """Places of all suffixes of several code sequences in order, judged by their first ``longest`` codes at least.

    ``ends`` is the end of each place's own sequence. The compared length doubles in each round,
    and only suffixes that still tie are sorted again.
    """
    n = len(codes)
    place = np.arange(n)
    rank = codes.astype(np.int64)
    order = np.argsort(rank, kind="stable")
    new = np.ones(n, bool)
    new[1:] = rank[order][1:] != rank[order][:-1]
    rank[order] = np.maximum.accumulate(np.where(new, place, 0))
    done = 1
    while done < longest:
        slots = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(slots):
            break
        members = order[slots]
        ahead = members + done
        both = rank[members] * (n + 1) + np.where(ahead < ends[members], rank[np.minimum(ahead, n - 1)] + 1, 0)
        by = np.argsort(both, kind="stable")
        members, both = members[by], both[by]
        order[slots] = members
        new[slots] = np.concatenate([[True], both[1:] != both[:-1]])
        rank[members] = np.maximum.accumulate(np.where(new, place, 0))[slots]
        done *= 2
    return order


def shared_lengths(hashes: tb.SpanHashes, a: np.ndarray, b: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Number of equal values from places ``a`` and ``b`` on, at most ``room``: found by halving steps over hashes."""
    have = np.zeros(len(a), np.int64)
    step = 1 << int(room.max(initial=0)).bit_length()
    while step:
        try_ = np.flatnonzero(have + step <= room)
        x, y = a[try_] + have[try_], b[try_] + have[try_]
        have[try_[hashes(x, x + step) == hashes(y, y + step)]] += step
        step //= 2
    return have


def joined(data: np.ndarray, at: np.ndarray, to: np.ndarray, first: np.ndarray, keep: np.ndarray) -> pa.Array:
    """One string per text: its kept words, one space between them."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at, to, owner = at[keep], to[keep], owner[keep]
    more = np.zeros(len(at), np.int64)
    more[:-1] = owner[1:] == owner[:-1]  # words with another one behind them: the byte after them is white space
    index, _ = tb.gather(at, to - at + more)
    out = data[index]
    out[_SPACE[out]] = 32
    sizes = np.bincount(owner, weights=to - at + more, minlength=len(first) - 1).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pa.Array.from_buffers(pa.large_string(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(out)]).cast(pa.string())
