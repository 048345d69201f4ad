"""Finding stretches in which a text repeats the same words over and over.

All suffixes of a text that share their first L words form a class. Classes are united from the
longest shared prefix down, like the edges of a spanning tree, and each keeps its places in order.
When two classes meet at L shared words, places that become neighbours at a distance q of at most
L / 3 start a stretch with period q: it goes on for q + L words.
"""

from __future__ import annotations

import sys
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.llm import textbytes as tb
from trialframe.llm import wordtext as wt

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def recurring_places(words: np.ndarray, first: np.ndarray, gram: int) -> np.ndarray:
    """Places whose next ``gram`` words also stand elsewhere in the same text; no other place can lie in a loop."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    place = np.flatnonzero(np.arange(len(words)) + gram <= first[1:][text])
    seen = wt.SequenceHashes(words)(place, place + gram) ^ tb.mix(text[place].astype(np.uint64) + np.uint64(1))
    order = np.argsort(seen)
    same = seen[order][1:] == seen[order][:-1]
    return np.sort(place[order[np.append(same, False) | np.concatenate([[False], same])[:len(order)]]])


def unite_by_shared_words(shared: np.ndarray, places: np.ndarray, copies: int, least: int) -> list[tuple[int, int, int]]:
    """Seeds (first word, period, end) of loops, from suffixes in order and the words that neighbours share.

    ``shared[k]`` belongs to the suffixes at ``places[k]`` and ``places[k + 1]``; 0 keeps them apart.
    """
    seeds = []
    lowest = list(range(len(places)))
    members: list = places.tolist()  # a class is a plain place until it grows
    edges = np.flatnonzero(shared)
    edges = edges[np.argsort(-shared[edges], kind="stable")]

    def top(k: int) -> int:
        while lowest[k] != k:
            lowest[k] = k = lowest[lowest[k]]
        return k

    for k, common in zip(edges.tolist(), shared[edges].tolist(), strict=True):
        a, b = top(k), top(k + 1)
        few, many = members[a], members[b]
        if isinstance(many, int) or (not isinstance(few, int) and len(few) > len(many)):
            few, many = many, few
        few = [few] if isinstance(few, int) else few
        many = [many] if isinstance(many, int) else many
        if len(few) * 8 < len(many):
            for x in few:
                insort(many, x)
        else:
            many = sorted(many + few)
        far = common // (copies - 1)
        before = last = -1
        for i, x in enumerate(few):
            at = bisect_left(many, x)
            left = many[at - 1] if at else -1
            if left >= 0 and left != before and x - left <= far and x - left + common >= least:
                seeds.append((left, x - left, x + common))
            right = many[at + 1] if at + 1 < len(many) else -1
            last = few[i + 1] if i + 1 < len(few) else -1
            if right >= 0 and right != last and right - x <= far and right - x + common >= least:
                seeds.append((x, right - x, right + common))
            before = x
        lowest[b] = a
        members[a], members[b] = many, None
    return seeds


def word_loops(words: np.ndarray, first: np.ndarray, copies: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, length, period) of all loops of several texts, by place; ``first`` numbers each text's first word."""
    # Two suffixes at distance q in a loop share at least so many words, whatever q is.
    gram = min(max((copies - 1) * q, least - q, 1) for q in range(1, least + 1))
    kept = recurring_places(words, first, gram)
    if not len(kept):
        return kept, kept, kept
    # Stretches of such places, each with the words that its last place still sees, as texts of their own.
    new = np.concatenate([[True], np.diff(kept) > 1])
    begin, stop = kept[new], kept[np.append(new[1:], True)] + gram
    source, offsets = tb.gather(begin, stop - begin)
    text = np.searchsorted(first, source, "right")
    codes = np.unique(words[source] ^ tb.mix(text.astype(np.uint64)), return_inverse=True)[1]
    ends = np.repeat(offsets[1:], np.diff(offsets))
    order = wt.suffix_order(codes, ends, int(np.diff(offsets).max()))
    a, b = order[:-1], order[1:]
    close = np.flatnonzero(codes[a] == codes[b])
    shared = np.zeros(len(a), np.int64)
    shared[close] = wt.shared_lengths(wt.SequenceHashes(codes.astype(np.uint64)), a[close], b[close],
                                      np.minimum(ends[a[close]] - a[close], ends[b[close]] - b[close]))
    shared[shared < gram] = 0
    seeds = unite_by_shared_words(shared, source[order], copies, least)
    if not seeds:
        return kept[:0], kept[:0], kept[:0]
    start, period, end = np.array(seeds).T
    by = np.lexsort((start, period, end))
    lead = np.concatenate([[True], (end[by][1:] != end[by][:-1]) | (period[by][1:] != period[by][:-1])])
    start, period, end = start[by][lead], period[by][lead], end[by][lead]
    by = np.lexsort((period, start))
    return start[by], (end - start)[by], period[by]


def collapse_loops(docs: DataFrame, key: str = "doc_id", text: str = "text", copies: int = 4, least: int = 6) -> DataFrame:
    """Find the loops of every text and leave only the first round of each.

    A loop is a stretch of words, as long as possible, in which words one smallest period apart
    are equal, with at least ``copies`` rounds and ``least`` words. Words are runs without ASCII
    white space. Output, one row per input row, repeated rows and rows without a key included:
    ``key``, ``loops`` (array of start, length and period in words, counted from 0, by start and
    period) and ``collapsed``, the words outside loops and in the first period of each, joined by
    one space. Null and empty texts have no loops and collapse to an empty text. Other columns
    are not read. A text is handled as a whole by one task; memory is about 100 bytes a word.
    """
    def find(batches):
        for whole in batches:
            for part in tb.slices(whole, "_text"):
                data, offsets = tb.flat(part.column("_text"))
                at, to, first = wt.word_spans(data, offsets)
                start, length, period = word_loops(tb.SpanHashes(data)(at, to), first, copies, least)
                text_of = np.searchsorted(first, start, "right") - 1
                again, _ = tb.gather(start + period, length - period)
                keep = np.ones(len(at), bool)
                keep[again] = False
                counts = np.concatenate([[0], np.cumsum(np.bincount(text_of, minlength=part.num_rows))])
                loops = pa.ListArray.from_arrays(pa.array(counts.astype(np.int32)), pa.StructArray.from_arrays(
                    [pa.array(start - first[text_of]), pa.array(length), pa.array(period)], names=["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays([part.column("_id"), loops, wt.joined(data, at, to, first, keep)],
                                                 names=[key, "loops", "collapsed"])

    rows = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text"))
    kind = rows.schema["_id"].dataType.simpleString()
    return rows.mapInArrow(find, f"`{key}` {kind}, loops array<struct<start: long, length: long, period: long>>, collapsed string")


def loop_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The strongest loop of every text (most rounds; ties: first, then shortest period) and digests of all loops and of what is left."""
    strongest = F.expr("""array_sort(loops, (a, b) -> CASE WHEN a.length * b.period > b.length * a.period THEN -1
        WHEN a.length * b.period < b.length * a.period THEN 1 WHEN a.start != b.start THEN int(sign(a.start - b.start))
        ELSE int(sign(a.period - b.period)) END)""")
    lines = F.expr("array_join(transform(loops, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return (collapse_loops(docs, key, text).withColumn("_top", F.try_element_at(strongest, F.lit(1)))
            .select(key, F.size("loops").cast("long").alias("n_runs"), "_top.start", "_top.length", "_top.period",
                    F.expr("1000 * _top.length DIV _top.period").alias("exponent_milli"),
                    F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))
