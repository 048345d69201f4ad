"""Removing passages that repeat earlier text, byte by byte, with suffix arrays.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier. Every such
string has an anchor: the place in it whose ``GRAM`` bytes have the smallest hash. Equal strings
have equal anchors, so only texts around equal anchors need comparing.

1. Anchors are dealt out by hash. Where the text around an anchor equals that around an earlier
   one as a whole, all strings with that anchor are repeats and no text is compared.
2. The text around the anchors that are left, which stand at the edges of repeated passages, is
   collected by anchor in shards of bounded size. Each shard gets a suffix array (doubling the
   sorted length and sorting only what is still tied), the common prefixes of neighbouring
   suffixes, and from these the first place of each string.
3. Where an anchor has several shards, each lists its first strings by fingerprint, and the
   earliest place of each fingerprint is found over all shards.
"""

from __future__ import annotations

import hashlib
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialframe.llm import groups
from trialframe.llm import textbytes as tb

cloudpickle.register_pickle_by_value(sys.modules[__name__])

GRAM = 32
#: Bytes of text per suffix array: of one shard of an anchor's texts, and of small shards taken
#: together, whose arrays sort fastest while they fit in a processor's cache.
SHARD_BYTES, CACHED_BYTES = 1_000_000, 250_000


def _slide(x: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` entries, by doubling."""
    have = 1
    while have < width:
        step = min(have, width - have)
        x = pick(x[:-step], x[step:])
        have += step
    return x


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place, text, hash of the bytes there) such that every string of ``length`` bytes in a text has one.

    In text that repeats itself many places tie; the first and last of each short stretch serve.
    """
    empty = np.zeros(0, np.int64)
    if len(data) < length:
        return empty, empty, np.zeros(0, np.uint64)
    hashes = tb.SpanHashes(data)
    at = np.arange(len(data) - GRAM + 1)
    order = (hashes(at, at + GRAM) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    width = length - GRAM + 1
    low = _slide(order, width, np.minimum)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    low[text[:len(low)] != text[length - 1:length - 1 + len(low)]] = 0  # strings that would cross texts
    pad = np.zeros(width - 1, np.uint32)
    place = np.flatnonzero(order == _slide(np.concatenate([pad, low, pad]), width, np.maximum)[:len(order)])
    owner, gram = text[place], hashes(place, place + GRAM)
    stretch = (place - offsets[owner]) // (width // 2)
    by = np.lexsort((place, gram, stretch, owner))
    new = np.ones(len(by), bool)
    new[1:] = (gram[by][1:] != gram[by][:-1]) | (stretch[by][1:] != stretch[by][:-1]) | (owner[by][1:] != owner[by][:-1])
    ends = np.append(new[1:], True)[:len(by)]
    keep = np.sort(by[new | ends])
    return place[keep], owner[keep], gram[keep]


def suffix_array(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Suffixes of several strings in order; ``ends`` is the end of each byte's own string.

    Equal suffixes stand in the order of their places. Starts from seven bytes and doubles the
    sorted length; only suffixes that still tie are sorted again.
    """
    n = len(data)
    padded = np.concatenate([data.astype(np.uint64) + np.uint64(1), np.zeros(7, np.uint64)])
    key = np.zeros(n, np.uint64)
    for k in range(7):
        key = key * np.uint64(257) + np.where(np.arange(n) + k < ends, padded[k:k + n], np.uint64(0))
    order = np.argsort(key)
    new = np.concatenate([[True], key[order][1:] != key[order][:-1]])
    first = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank = np.empty(n, np.int64)
    rank[order] = first
    done, longest = 7, int((ends - np.arange(n)).max(initial=0))
    while done < longest:
        tied = ~(new & np.append(new[1:], True))
        slots = np.flatnonzero(tied)
        if not len(slots):
            break
        members = order[slots]
        ahead = members + done
        second = np.where(ahead < ends[members], rank[np.minimum(ahead, n - 1)], -1)
        both = rank[members] * (n + 1) + second + 1
        by = np.argsort(both)
        members, both = members[by], both[by]
        order[slots] = members
        new[slots] = np.concatenate([[True], both[1:] != both[:-1]])
        first = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        rank[members] = first[slots]
        done *= 2
    slots = np.flatnonzero(~(new & np.append(new[1:], True)))
    order[slots] = np.sort(rank[order[slots]] * (n + 1) + order[slots]) % (n + 1)
    return order


def common_prefixes(data: np.ndarray, ends: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Bytes that each suffix shares with the one before it in ``order``.

    Going through the text, a suffix shares one byte less than the suffix one place earlier if
    both it and its neighbour in order follow the same byte. Only the other places are compared.
    """
    n = len(data)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    place = np.arange(n)
    begins = np.concatenate([[True], ends[1:] != ends[:-1]])
    fresh = (before < 0) | begins | begins[before] | (data[place - 1] != data[before - 1])
    at = np.flatnonzero(fresh)
    shared = np.zeros(len(at), np.int64)
    going = np.flatnonzero(before[at] >= 0)
    while len(going):
        a, b = at[going] + shared[going], before[at[going]] + shared[going]
        same = (a < ends[at[going]]) & (b < ends[before[at[going]]])
        same &= data[np.minimum(a, n - 1)] == data[np.minimum(b, n - 1)]
        going = going[same]
        shared[going] += 1
    last = np.cumsum(fresh) - 1
    return (shared[last] - (place - at[last]))[order]


def first_strings(data: np.ndarray, offsets: np.ndarray, key: np.ndarray, start: np.ndarray, length: int):
    """Strings of ``length`` bytes in a shard: (place in the shard, piece, place in its text, is the first such string here).

    ``key`` and ``start`` say where each piece of the shard begins in the corpus.
    """
    ends = np.repeat(offsets[1:], np.diff(offsets))
    order = suffix_array(data, ends)
    shared = common_prefixes(data, ends, order)
    group = np.cumsum(shared < length)
    whole = ends[order] - order >= length
    place, group = order[whole], group[whole]
    piece = np.searchsorted(offsets, place, "right") - 1
    at = start[piece] + place - offsets[piece]
    first = np.ones(len(place), bool)
    same = group[1:] == group[:-1]
    many = np.flatnonzero(np.append(same, False) | np.concatenate([[False], same])[:len(group)]) if len(group) else group
    by = many[np.lexsort((at[many], key[piece[many]], group[many]))]
    new = np.concatenate([[True], group[by][1:] != group[by][:-1]])[:len(by)]
    lead = by[np.maximum.accumulate(np.where(new, np.arange(len(by)), 0))] if len(by) else by
    first[by] = (key[piece[by]] == key[piece[lead]]) & (at[by] == at[lead])
    return place, piece, at, first


def runs(key: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Union of ranges per key; touching ranges become one."""
    by = np.lexsort((start, key))
    key, start, end = key[by], start[by], end[by]
    if not len(key):
        return key, start, end
    group = np.cumsum(np.concatenate([[0], key[1:] != key[:-1]]))
    far = int(end.max()) + 1
    reach = np.maximum.accumulate(end + group * far)
    new = np.concatenate([[True], start[1:] + group[1:] * far > reach[:-1]])
    at = np.flatnonzero(new)
    last = np.append(at[1:], len(key)) - 1
    return key[at], start[at], reach[last] - group[last] * far


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 100, kept: str | None = None) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a text with a smaller key, or in the same text further ahead; strings do
    not cross texts and are judged on the input. Output, one row per input row: ``key``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed), ``kept_sha256`` of the bytes left,
    and with ``kept`` these bytes in a column of that name. Null texts count as empty. Rows
    without a key stay whole. Keys must be unique but for exact repeats of a row, which do not
    count as earlier than each other.
    """
    before = length - GRAM  # a string may begin so far ahead of its anchor
    shard_rows = max(1, SHARD_BYTES // (before + length))
    rows = docs.select(F.col(key).cast("long").alias("_id"), F.col(text).alias("_text"))

    def find(batches):
        for whole in batches:
            for part in tb.slices(whole, "_text"):
                data, offsets = tb.flat(part.column("_text"))
                place, owner, gram = anchors(data, offsets, length)
                left, right = np.maximum(place - before, offsets[owner]), np.minimum(place + length, offsets[owner + 1])
                around = tb.SpanHashes(data)(left, right) ^ tb.mix((place - left).astype(np.uint64))
                ids, at = part.column("_id").to_numpy()[owner], place - offsets[owner]
                # Repeats of what this batch holds earlier are known already. They go anywhere, so that the
                # anchors of a very common passage do not all go to one task.
                known = np.zeros(len(at), bool)
                both = gram ^ tb.mix(around)
                by = np.lexsort((at, ids, both))
                new = np.concatenate([[True], both[by][1:] != both[by][:-1]])[:len(by)]
                lead = by[np.maximum.accumulate(np.where(new, np.arange(len(by)), 0))]
                known[by] = (ids[by] != ids[lead]) | (at[by] != at[lead])
                gram = np.where(known, tb.mix(ids.astype(np.uint64) + tb.mix(at.astype(np.uint64))), gram)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram.view(np.int64)), pa.array(around.view(np.int64)), pa.array(ids), pa.array(at.astype(np.int32)),
                     pa.array(known)], names=["_gram", "_around", "_id", "_at", "_known"])

    def sort_out(batches):
        """Anchors whose surroundings repeat an earlier one's, and those that need a comparison.

        Works on sorted batches with a few values carried over, so an anchor of any frequency fits.
        The different surroundings of an anchor are numbered, and each ``shard_rows`` of them form a shard.
        """
        gram = around = None
        seen = 0  # surroundings of the last anchor after its first
        lead, head, told = (0, 0), (0, 0), False  # first of the surroundings, first of the anchor, and whether it is out
        for b in batches:
            known = b.filter(b.column("_known"))
            yield pa.RecordBatch.from_arrays([known.column("_id"), known.column("_at"), pa.array(np.zeros(known.num_rows, np.int64)),
                                              pa.array(np.full(known.num_rows, -1))], names=["_id", "_at", "_gram", "_shard"])
            b = b.filter(pc.invert(b.column("_known")))
            if not b.num_rows:
                continue
            g, a, ids, at = (b.column(c).to_numpy() for c in ("_gram", "_around", "_id", "_at"))
            new = np.concatenate([[g[0] != gram], g[1:] != g[:-1]])
            other = new | np.concatenate([[a[0] != around], a[1:] != a[:-1]])
            index = np.arange(len(g))
            own = np.maximum.accumulate(np.where(other, index, -1))
            top = np.maximum.accumulate(np.where(new, index, -1))
            lead_id, lead_at = np.where(own < 0, lead[0], ids[own]), np.where(own < 0, lead[1], at[own])
            repeat = ~other & ((ids != lead_id) | (at != lead_at))
            second = other & ~new
            number = np.cumsum(second)
            number = np.where(top < 0, seen + number, number - number[top])
            heads = np.unique(top[second])
            rest = np.concatenate([heads[heads >= 0], index[second]])
            out = [(ids[repeat], at[repeat], np.zeros(repeat.sum(), np.int64), np.full(repeat.sum(), -1)),
                   (ids[rest], at[rest], g[rest], number[rest] // shard_rows)]
            if (heads < 0).any() and not told:
                out.append((np.array([head[0]]), np.array([head[1]]), np.array([gram]), np.array([0])))
            told = bool(second[top == top[-1]].any() or (told and top[-1] < 0))
            gram, around, lead, seen = g[-1], a[-1], (lead_id[-1], lead_at[-1]), number[-1]
            head = (ids[top[-1]], at[top[-1]]) if top[-1] >= 0 else head
            cols = [np.concatenate([o[k] for o in out]) for k in range(4)]
            yield pa.RecordBatch.from_arrays([pa.array(cols[0].astype(np.int64)), pa.array(cols[1].astype(np.int32)),
                                              pa.array(cols[2].astype(np.int64)), pa.array(cols[3])], names=["_id", "_at", "_gram", "_shard"])

    def cut(batches):
        """Text around the anchors that need a comparison."""
        for whole in batches:
            for part in tb.slices(whole, "_text"):
                data, offsets = tb.flat(part.column("_text"))
                marks = part.column("_marks")
                owner = np.repeat(np.arange(part.num_rows), marks.value_lengths().to_numpy())
                fields = marks.flatten()
                place = fields.field("_at").to_numpy() + offsets[owner]
                left, right = np.maximum(place - before, offsets[owner]), np.minimum(place + length, offsets[owner + 1])
                index, ends = tb.gather(left, right - left)
                pieces = pa.Array.from_buffers(pa.binary(), len(left), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data[index])])
                group = fields.field("_gram").to_numpy().view(np.uint64) + tb.mix(fields.field("_shard").to_numpy().astype(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(group.view(np.int64)), fields.field("_gram"), fields.field("_several"),
                                                  part.column("_id").take(pa.array(owner)), pa.array(left - offsets[owner]), pieces],
                                                 names=["_group", "_gram", "_several", "_id", "_start", "_piece"])

    span_names = ["_id", "_from", "_to", "_gram", "_print"]

    def compare(batches):
        """Ranges that repeat earlier text of their shard, and the first strings of anchors with several shards.

        The former have no ``_gram`` and a ``_print`` of their own, so that they spread over all tasks.
        """
        for table, edges in groups.whole_groups(batches, "_group"):
            data, offsets = tb.flat(table.column("_piece"))
            gram, ids, start = (table.column(c).to_numpy() for c in ("_gram", "_id", "_start"))
            shared = table.column("_several").to_numpy()
            a = 0
            while a < len(ids):
                # Small shards together; a larger one alone.
                fit = edges[np.searchsorted(offsets[edges], offsets[a] + CACHED_BYTES, "right") - 1]
                stop = int(fit if fit > a else edges[np.searchsorted(edges, a, "right")])
                own = data[offsets[a]:offsets[stop]]
                place, piece, at, first = first_strings(own, offsets[a:stop + 1] - offsets[a], ids[a:stop], start[a:stop], length)
                k, s, e = runs(ids[a:stop][piece[~first]], at[~first], at[~first] + length)
                yield pa.RecordBatch.from_arrays([pa.array(k), pa.array(s.astype(np.int32)), pa.array(e.astype(np.int32)),
                                                  pa.nulls(len(k), pa.int64()), pa.array(tb.mix((k + (s << 40)).astype(np.uint64)).view(np.int64))], names=span_names)
                tell = np.flatnonzero(first & shared[a:stop][piece]) if shared[a:stop].any() else []
                if len(tell):
                    prints = tb.SpanHashes(own)(place[tell], place[tell] + length)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[a:stop][piece[tell]]), pa.array(at[tell].astype(np.int32)), pa.array((at[tell] + length).astype(np.int32)),
                         pa.array(gram[a:stop][piece[tell]]), pa.array(prints.view(np.int64))], names=span_names)
                a = stop

    output = f"{key} long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + (f", {kept} binary" if kept else "")

    def remove(batches):
        for whole in batches:
            for part in tb.slices(whole, "_text"):
                data, offsets = tb.flat(part.column("_text"))
                spans = part.column("_spans")
                owner = np.repeat(np.arange(part.num_rows), spans.value_lengths().fill_null(0).to_numpy())
                fields = spans.flatten()
                size = np.diff(offsets)
                low = np.maximum(fields.field("_from").to_numpy(zero_copy_only=False).astype(np.int64), 0)
                high = np.minimum(fields.field("_to").to_numpy(zero_copy_only=False).astype(np.int64), size[owner])
                owner, low, high = runs(owner, low, high)
                removed = np.bincount(owner, weights=high - low, minlength=part.num_rows).astype(np.int64)
                index, _ = tb.gather(offsets[owner] + low, high - low)
                stays = np.ones(len(data), bool)
                stays[index] = False
                ends = np.concatenate([[0], np.cumsum(size - removed)])
                left = data[stays].tobytes()
                texts = [left[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("_id"), pa.array(size), pa.array(removed), pa.array(np.bincount(owner, minlength=part.num_rows)),
                     pa.array([hashlib.sha256(t).hexdigest() for t in texts]), *([pa.array(texts, pa.binary())] if kept else [])],
                    names=[key, "n_bytes", "n_removed", "n_spans", "kept_sha256", *([kept] if kept else [])])

    found = (rows.filter("_id is not null").mapInArrow(find, "_gram long, _around long, _id long, _at int, _known boolean")
             .repartition("_gram").sortWithinPartitions("_gram", "_around", "_id", "_at")
             .mapInArrow(sort_out, "_id long, _at int, _gram long, _shard long").checkpoint())
    open_ = found.filter("_shard >= 0")
    several = bool(found.filter("_shard > 0").limit(1).count())
    told = F.max("_shard").over(Window.partitionBy("_gram")) > 0 if several else F.lit(False)
    marks = open_.withColumn("_several", told).groupBy("_id").agg(F.collect_set(F.struct("_at", "_gram", "_shard", "_several")).alias("_marks"))
    keyed = rows.filter("_id is not null")  # both joins below read the same shuffle of the texts
    pieces = (keyed.join(marks, "_id").mapInArrow(cut, "_group long, _gram long, _several boolean, _id long, _start long, _piece binary")
              .repartition("_group").sortWithinPartitions("_group"))
    compared = pieces.mapInArrow(compare, "_id long, _from int, _to int, _gram long, _print long")
    if several:
        place = F.struct("_id", "_from")
        compared = (compared.withColumn("_first", F.min(place).over(Window.partitionBy("_gram", "_print")))
                    .filter(F.col("_gram").isNull() | (place > F.col("_first"))))
    spans = (compared.select("_id", "_from", "_to")
             .union(found.filter("_shard < 0").select("_id", (F.col("_at") - before).alias("_from"), (F.col("_at") + length).alias("_to")))
             .groupBy("_id").agg(F.collect_list(F.struct("_from", "_to")).alias("_spans")))
    whole = rows.filter("_id is null").withColumn("_spans", F.lit(None).cast(spans.schema["_spans"].dataType))
    return keyed.join(spans, "_id", "left").unionByName(whole).mapInArrow(remove, output)
