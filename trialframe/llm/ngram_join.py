"""Linking near-duplicate texts by the Jaccard similarity of their word n-grams.

A global order ranks all n-grams the same way in every text. Two texts with similarity J have
the same first n-gram under a random order with probability J. One shared first n-gram says
little, so a candidate must share it under several orders at once; many such combinations are
tried, so hardly any similar pair fails all of them. Only candidates are compared in full.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialframe.llm import groups
from trialframe.llm import textbytes as tb
from trialframe.session import shared_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Orders, orders that must agree at once, and combinations tried. A pair with similarity 0.75
#: agrees on 48 of 64 orders on average and fails all combinations less than once in a million.
ORDERS, AT_ONCE, COMBINATIONS = 64, 4, 96

_rng = np.random.default_rng(41)
_FACTORS = _rng.integers(0, 2**63, ORDERS).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_CHOSEN = np.stack([_rng.choice(ORDERS, AT_ONCE, replace=False) for _ in range(COMBINATIONS)])

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed n-grams of each text, sorted, and the offsets of each text in them.

    Words are runs of bytes without ASCII white space, with A-Z in lower case. A text with
    fewer than ``words`` words has its whole sequence as its only n-gram.
    """
    n = len(offsets) - 1
    data = _LOWER[data]
    inside = ~_SPACE[data]
    full = np.diff(offsets) > 0
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    first, last = offsets[:-1][full], offsets[1:][full] - 1
    starts[first], ends[last] = inside[first], inside[last]
    at, to = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    h = tb.SpanHashes(data)(at, to)
    count = np.bincount(np.searchsorted(offsets, at, "right") - 1, minlength=n)
    begin = np.cumsum(count) - count
    number = np.where(count > 0, np.maximum(count - words + 1, 1), 0)
    index, _ = tb.gather(begin, number)
    text = np.repeat(np.arange(n), number)
    stop = (begin + count)[text]
    gram = np.zeros(len(index), np.uint64)
    for k in range(words):
        there = index + k < stop
        next_ = gram * np.uint64(0x9E3779B97F4A7C15) + h[np.minimum(index + k, max(len(h) - 1, 0))]
        gram = np.where(there, next_ ^ (next_ >> np.uint64(29)), gram)
    gram = tb.mix(gram)
    order = np.lexsort((gram, text))
    text, gram = text[order], gram[order]
    new = np.ones(len(gram), bool)
    new[1:] = (gram[1:] != gram[:-1]) | (text[1:] != text[:-1])
    return gram[new], np.concatenate([[0], np.cumsum(np.bincount(text[new], minlength=n))])


def first_under_orders(grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """(texts, orders): the first n-gram of each text that is not empty, under each order."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    return np.stack([np.minimum.reduceat(grams * f, starts) for f in _FACTORS], axis=1) if len(starts) else np.zeros((0, ORDERS), np.uint64)


class _Union:
    """Components of the members of one group as links come in."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            low = np.minimum(self.label[a], self.label[b])
            top = np.maximum(self.label[a], self.label[b])
            np.minimum.at(self.label, top, low)
            while True:
                new = self.label[self.label]
                if (new == self.label).all():
                    break
                self.label = new
            left = self.label[a] != self.label[b]
            a, b = a[left], b[left]


def link_group(grams: np.ndarray, offsets: np.ndarray, per_hundred: int, block: np.ndarray | None = None) -> np.ndarray:
    """First member of each member's component, by the links that hold within one group.

    Neighbours under a few orders are compared first, which joins large groups of copies with
    few comparisons. Then every pair that is still apart and can be similar enough is compared.
    With two kinds of ``block``, pairs within a block are left to other tasks.
    """
    sizes, n = np.diff(offsets), len(offsets) - 1
    owner = np.repeat(np.arange(n), sizes)
    codes = np.sort(tb.mix(grams + owner.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03)))
    first = first_under_orders(grams, offsets)
    union = _Union(n)

    def compare(a: np.ndarray, b: np.ndarray) -> None:
        apart = (union.label[a] != union.label[b]) & (100 * np.minimum(sizes[a], sizes[b]) >= per_hundred * np.maximum(sizes[a], sizes[b]))
        a, b = a[apart], b[apart]
        small, large = np.where(sizes[a] <= sizes[b], a, b), np.where(sizes[a] <= sizes[b], b, a)
        cuts = np.searchsorted(np.cumsum(sizes[small]), np.arange(1, sizes[small].sum() // 2_000_000 + 1) * 2_000_000)
        for x, y in zip(np.split(small, cuts), np.split(large, cuts), strict=True):
            if not len(x):
                continue
            index, at = tb.gather(offsets[x], sizes[x])
            want = tb.mix(grams[index] + np.repeat(y, sizes[x]).astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
            hit = codes[np.minimum(np.searchsorted(codes, want), len(codes) - 1)] == want
            both = np.add.reduceat(hit.astype(np.int64), at[:-1])
            near = 100 * both >= per_hundred * (sizes[x] + sizes[y] - both)
            union.add(x[near], y[near])

    for k in range(0, ORDERS, 8):
        order = np.lexsort((first[:, (k + 1) % ORDERS], first[:, k]))
        compare(order[:-1], order[1:])
    # A similar pair agrees on 48 orders on average; fewer than 22 happen less than once in 10**12.
    for some in np.array_split(np.arange(n), n * n // 1_000_000 + 1):
        open_ = union.label[some][:, None] != union.label[None, :]
        open_ &= some[:, None] < np.arange(n)
        if block is not None and (block != block[0]).any():
            open_ &= block[some][:, None] != block
        i, j = np.nonzero(open_)
        for a, b in zip(np.array_split(some[i], len(i) // 100_000 + 1), np.array_split(j, len(i) // 100_000 + 1), strict=True):
            agree = (first[a] == first[b]).sum(axis=1) >= 22
            compare(a[agree], b[agree])
    return union.label


def link_similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, per_hundred: int = 75,
                       block_rows: int = 2000) -> DataFrame:
    """Group texts linked by n-gram similarity: one row per document with its class.

    Two texts link when 100 * shared n-grams >= ``per_hundred`` * n-grams in either. Output:
    ``key``, ``n_shingles`` (size of the text's n-gram set) and ``component_id`` (smallest key
    reachable by links, itself included). Null texts and texts without words link with
    nothing. Rows with a null key are left out; of rows that repeat a key one result is
    returned, and a key with several texts takes the links of all of them.

    Texts with equal sets are joined first, so any number of copies costs one comparison. Other
    candidates form groups; a task compares a group, or two blocks of one beyond ``block_rows``.
    """
    shared_dir(docs.sparkSession)
    rows = docs.filter(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("_id"), F.col(text).alias("_text"))
    schema = T.StructType([T.StructField("_id", T.LongType()), T.StructField("_n", T.LongType()), T.StructField("_set", T.LongType()),
                           T.StructField("_keys", T.ArrayType(T.LongType()))])

    def describe(batches):
        for whole in batches:
            for part in tb.slices(whole, "_text"):
                grams, offsets = shingle_sets(*tb.flat(part.column("_text")), words)
                n, full = np.diff(offsets), np.diff(offsets) > 0
                first = first_under_orders(grams, offsets)
                keys = np.stack([tb.mix(sum(tb.mix(first[:, o]) * np.uint64(2 * i + 3) for i, o in enumerate(chosen)) + np.uint64(c))
                                 for c, chosen in enumerate(_CHOSEN)], axis=1)
                ends = np.concatenate([[0], np.cumsum(np.where(full, COMBINATIONS, 0))]).astype(np.int32)
                sums = np.zeros(len(n), np.uint64)
                if full.any():
                    sums[full] = np.add.reduceat(tb.mix(grams ^ np.uint64(99)), offsets[:-1][full]) + n[full].astype(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("_id"), pa.array(n), pa.array(sums.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1).view(np.int64)))], names=schema.names)

    described = rows.mapInArrow(describe, schema).checkpoint()
    full = described.filter("_n > 0")
    # One representative of texts with equal sets goes on.
    equal = full.groupBy("_set", "_n").agg(F.min("_id").alias("_first"), F.min_by("_keys", "_id").alias("_keys"))
    copies = (full.select("_id", "_set", "_n").join(equal.select("_set", "_n", "_first"), ["_set", "_n"])
              .filter("_id != _first").select(F.col("_id").alias("a"), F.col("_first").alias("b")))

    def stars(batches):
        """Link every text of a key with the first one; batches are sorted by key and text."""
        last, leader = None, None
        for b in batches:
            if not b.num_rows:
                continue
            keys, ids = b.column("_key").to_numpy(), b.column("_first").to_numpy()
            new = np.concatenate([[keys[0] != last], keys[1:] != keys[:-1]])
            at = np.maximum.accumulate(np.where(new, np.arange(len(keys)), -1))
            top = np.where(at >= 0, ids[at], leader if leader is not None else 0)
            last, leader = keys[-1], top[-1]
            pairs = np.unique(np.stack([top, ids])[:, top != ids], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    keyed = equal.select("_first", F.explode("_keys").alias("_key")).repartition("_key").sortWithinPartitions("_key", "_first")
    candidates = groups.components(keyed.mapInArrow(stars, "a long, b long"))
    dealt = (groups.deal_groups(candidates.select(F.col("member").alias("_id"), "component"), "component", "_id", block_rows)
             .select("_id", "_meet", "_block"))

    def verify(batches):
        for table, edges in groups.whole_groups(batches, "_meet"):
            ids, block = table.column("_id").to_numpy(), table.column("_block").to_numpy()
            grams, offsets = shingle_sets(*tb.flat(table.column("_text")), words)
            for start, stop in zip(edges[:-1], edges[1:], strict=True):
                use = start + np.flatnonzero(np.diff(offsets)[start:stop] > 0)
                if len(use) < 2:
                    continue
                index, at = tb.gather(offsets[use], np.diff(offsets)[use])
                label = link_group(grams[index], at, per_hundred, block[use])
                linked = np.flatnonzero(label != np.arange(len(use)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[use[linked]]), pa.array(ids[use[label[linked]]])], names=["a", "b"])

    texts = dealt.join(rows, "_id").repartition("_meet").sortWithinPartitions("_meet")
    links = texts.mapInArrow(verify, "a long, b long").union(copies)
    found = groups.components(links).select(F.col("member").alias("_id"), "component")
    return (described.groupBy("_id").agg(F.max("_n").alias("n_shingles")).join(found, "_id", "left")
            .select(F.col("_id").alias(key), "n_shingles", F.coalesce("component", "_id").alias("component_id")))
