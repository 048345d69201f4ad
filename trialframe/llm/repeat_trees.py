"""Removing passages that stand in an earlier document, word by word, with suffix trees over groups of bounded size.

Suffixes of the corpus are split over tasks by how they begin. Only some of them take part: every
passage of ``window`` words has an opening of ``PREFIX`` words whose hash is the smallest in it, so
equal passages have equal openings and meet in one group.

1. Where all words around an opening equal those around the same opening in an earlier document,
   every passage with it is a repeat, and no tree is needed.
2. Openings that are left with different surroundings, at the edges of repeated passages, get their
   surroundings sent to the group of the opening. Its suffixes are sorted into a tree. Below the
   inner nodes at ``window`` words or deeper hang the places of one repeated passage each.
3. An opening too common for one task is split by longer prefixes: its passages form groups by all
   of their words. Such a group is one node, and only its earliest document matters.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialframe.llm import groups
from trialframe.llm import textbytes as tb
from trialframe.llm import wordtext as wt
from trialframe.session import shared_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PREFIX = 7
#: Different surroundings of one opening that a task takes (about 2 kB each), and words per tree, which sort fastest in a processor's cache.
GROUP_ROWS, TREE_WORDS = 5_000, 40_000

_SUFFIXES = "_group long, _around long, _id long, _at int, _known boolean"


def _over(x: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` entries."""
    out = x[:len(x) - width + 1].copy()
    for k in range(1, width):
        pick(out, x[k:len(x) - width + 1 + k], out=out)
    return out


def openings(hashes: tb.SpanHashes, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place, text, hash) of the ``PREFIX`` words that stand for the passages of ``window`` words around them."""
    n, width = int(first[-1]), window - PREFIX + 1
    if n < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    place = np.arange(n - PREFIX + 1)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    gram = hashes(place, place + PREFIX)
    order = (gram >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    low = _over(order, width, np.minimum)
    low[text[:len(low)] != text[window - 1:window - 1 + len(low)]] = 0  # passages that would cross texts
    pad = np.zeros(width - 1, np.uint32)
    place = np.flatnonzero(order == _over(np.concatenate([pad, low, pad]), width, np.maximum))
    return place, text[place], gram[place]


def _suffixes(group: np.ndarray, around: np.ndarray, ids: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """Rows that ask for the earliest document of each group and surroundings.

    What an earlier document of the same batch holds is known to be a repeat. Such rows get a group of
    their own, so the openings of a very common passage do not all go to one task.
    """
    both = group ^ tb.mix(around + np.uint64(1))
    by = np.lexsort((ids, both))
    new = np.ones(len(by), bool)
    new[1:] = both[by][1:] != both[by][:-1]
    known = np.zeros(len(by), bool)
    known[by] = ids[by] != ids[by][np.maximum.accumulate(np.where(new, np.arange(len(by)), 0))]
    group = np.where(known, tb.mix(ids.astype(np.uint64) + tb.mix(at.astype(np.uint64))), group)
    return pa.RecordBatch.from_arrays([pa.array(group.view(np.int64)), pa.array(around.view(np.int64)), pa.array(ids), pa.array(at.astype(np.int32)), pa.array(known)],
                                      names=["_group", "_around", "_id", "_at", "_known"])


def repeated_passages(data: np.ndarray, offsets: np.ndarray, group: np.ndarray, ids: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(piece, word in it) of each passage that an earlier document has in the same group, from a suffix tree of the pieces."""
    at, to, first = wt.word_spans(data, offsets)
    piece = np.repeat(np.arange(len(first) - 1), np.diff(first))
    words = tb.SpanHashes(data)(at, to) ^ tb.mix(group[piece].view(np.uint64))  # groups share no words, so no nodes
    codes = np.unique(words, return_inverse=True)[1]
    ends = first[1:][piece]
    order = wt.suffix_order(codes, ends, window)
    order = order[ends[order] - order >= window]
    if not len(order):
        return order, order
    room = np.full(len(order) - 1, window)
    deep = wt.shared_lengths(wt.SequenceHashes(codes.astype(np.uint64)), order[:-1], order[1:], room) >= window
    top = np.flatnonzero(np.concatenate([[True], ~deep]))  # first leaf below each node
    earliest = np.repeat(np.minimum.reduceat(ids[piece[order]], top), np.diff(np.append(top, len(order))))
    again = order[ids[piece[order]] > earliest]
    return piece[again], again - first[piece[again]]


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 13, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Remove each word in a passage of ``window`` words that also stands in a document with a smaller key.

    Words are runs without ASCII white space, compared as they are. Passages do not cross documents
    and are judged on the input; what a document repeats of itself stays. Output, one row per input
    row: ``key``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by one space. Null and
    empty texts have no words. Rows without a key stay whole and make no other document repeat them.
    Repeated rows of a key count as one document. Other columns are not read.
    """
    if window <= PREFIX:
        raise ValueError(f"a passage needs more than {PREFIX} words")
    before = window - PREFIX  # a passage may begin so many words ahead of its opening
    shared_dir(docs.sparkSession)
    rows = docs.select(F.col(key).cast("long").alias("_id"), F.col(text).alias("_text"))
    keyed = rows.filter("_id is not null")

    def texts(batches):
        for whole in batches:
            for part in tb.slices(whole, "_text"):
                data, offsets = tb.flat(part.column("_text"))
                yield part, data, *wt.word_spans(data, offsets)

    def find(batches):
        for part, data, at, to, first in texts(batches):
            hashes = wt.SequenceHashes(tb.SpanHashes(data)(at, to))
            place, owner, gram = openings(hashes, first, window)
            left, right = np.maximum(place - before, first[owner]), np.minimum(place + window, first[owner + 1])
            around = hashes(left, right) ^ tb.mix((place - left).astype(np.uint64))
            yield _suffixes(gram, around, part.column("_id").to_numpy()[owner], place - first[owner])

    def marked(batches):
        """Texts with the openings in question: (ids, data, word spans, text and first word of each piece, its end, its group)."""
        for part, data, at, to, first in texts(batches):
            marks = part.column("_marks")
            owner = np.repeat(np.arange(part.num_rows), marks.value_lengths().to_numpy())
            place = marks.flatten().field("_at").to_numpy() + first[owner]
            left, right = np.maximum(place - before, first[owner]), np.minimum(place + window, first[owner + 1])
            yield part.column("_id").to_numpy(), data, at, to, first, owner, left, right, marks.flatten().field("_group")

    def cut(batches):
        for ids, data, at, to, first, owner, left, right, group in marked(batches):
            index, ends = tb.gather(at[left], to[right - 1] - at[left])
            pieces = pa.Array.from_buffers(pa.binary(), len(left), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data[index])])
            yield pa.RecordBatch.from_arrays([group, pa.array(ids[owner]), pa.array((left - first[owner]).astype(np.int32)), pieces],
                                             names=["_group", "_id", "_at", "_piece"])

    def lengthen(batches):
        for ids, data, at, to, first, owner, left, right, _ in marked(batches):
            place, ends = tb.gather(left, np.maximum(right - left - window + 1, 0))
            text_of = np.repeat(owner, np.diff(ends))
            print_ = wt.SequenceHashes(tb.SpanHashes(data)(at, to))(place, place + window)
            yield _suffixes(print_, tb.mix(print_), ids[text_of], place - first[text_of])

    def compare(batches):
        for table, edges in groups.whole_groups(batches, "_group"):
            data, offsets = tb.flat(table.column("_piece"))
            group, ids, start = (table.column(c).to_numpy() for c in ("_group", "_id", "_at"))
            # Small groups share a tree; a larger one has its own.
            step, a = max(1, TREE_WORDS // (window + before)), 0
            while a < len(ids):
                fit = edges[np.searchsorted(edges, a + step, "right") - 1]
                b = int(fit if fit > a else edges[np.searchsorted(edges, a, "right")])
                piece, word = repeated_passages(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], group[a:b], ids[a:b], window)
                low = (start[a:b][piece] + word).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(ids[a:b][piece]), pa.array(low), pa.array(low + np.int32(window))], names=["_id", "_from", "_to"])
                a = b

    def remove(batches):
        for part, data, at, to, first in texts(batches):
            spans = part.column("_spans")
            owner = np.repeat(np.arange(part.num_rows), spans.value_lengths().fill_null(0).to_numpy())
            fields = spans.flatten()
            low = np.maximum(fields.field("_from").to_numpy(zero_copy_only=False).astype(np.int64) + first[owner], first[owner])
            high = np.minimum(fields.field("_to").to_numpy(zero_copy_only=False).astype(np.int64) + first[owner], first[owner + 1])
            inside = np.zeros(len(at) + 1, np.int64)
            np.add.at(inside, low, 1)
            np.add.at(inside, high, -1)
            keep = np.cumsum(inside)[:-1] == 0
            count = np.diff(first)
            left = np.bincount(np.repeat(np.arange(part.num_rows), count)[keep], minlength=part.num_rows)
            yield pa.RecordBatch.from_arrays([part.column("_id"), pa.array(count), pa.array(count - left), wt.joined(data, at, to, first, keep)],
                                             names=[key, "n_words", "n_removed", "kept"])

    same = Window.partitionBy("_group", "_around")
    group = Window.partitionBy("_group")
    asked = (keyed.mapInArrow(find, _SUFFIXES).repartition("_group")
             .withColumn("_first", F.min("_id").over(same))
             .withColumn("_kinds", F.sum((F.row_number().over(same.orderBy("_id")) == 1).cast("int")).over(group))
             .withColumn("_settled", F.expr("_known OR _id > _first"))
             .withColumn("_open", F.expr("NOT _settled AND _kinds > 1") & (F.min("_first").over(group) < F.max("_first").over(group)))
             .filter("_settled OR _open").select("_group", "_id", "_at", "_kinds", "_settled").checkpoint())

    def texts_with(openings_: DataFrame) -> DataFrame:
        return keyed.join(openings_.groupBy("_id").agg(F.collect_set(F.struct("_at", "_group")).alias("_marks")), "_id")

    open_ = asked.filter("NOT _settled")
    spans = (texts_with(open_.filter(F.col("_kinds") <= group_rows)).mapInArrow(cut, "_group long, _id long, _at int, _piece binary")
             .repartition("_group").sortWithinPartitions("_group").mapInArrow(compare, "_id long, _from int, _to int")
             .union(asked.filter("_settled").select("_id", F.col("_at") - before, F.col("_at") + window)))
    common = open_.filter(F.col("_kinds") > group_rows)
    if common.limit(1).count():
        longer = texts_with(common).mapInArrow(lengthen, _SUFFIXES).withColumn("_first", F.min("_id").over(same))
        spans = spans.union(longer.filter("_known OR _id > _first").select("_id", "_at", F.col("_at") + window))
    spans = spans.groupBy("_id").agg(F.collect_list(F.struct("_from", "_to")).alias("_spans"))
    whole = rows.filter("_id is null").withColumn("_spans", F.lit(None).cast(spans.schema["_spans"].dataType))
    return keyed.join(spans, "_id", "left").unionByName(whole).mapInArrow(remove, f"`{key}` long, n_words long, n_removed long, kept string")
