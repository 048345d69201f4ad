"""Encoding texts into the pieces of a merge-type vocabulary with seeded dropout, and decoding them.

Merging starts from the characters of a word and joins the best adjacent pair again and again.
With dropout a candidate merge is skipped for good if a hash of the seed, the row, the word's
number in the text and the merge's place falls below a threshold, so every occurrence of a word
gets a segmentation of its own, and a rerun repeats it. Every segmentation decodes to the same text: a character that is not in the
vocabulary is written as its bytes, and a space is put before each text and taken off again.

Pieces never run from one word into the space before the next, so words are independent. A
worker encodes each distinct word of a slice of texts once without dropout. This also serves the
occurrences that skip none of the merges met on the way; the others are encoded one by one. All
words of a slice are merged in step.
"""

from __future__ import annotations

import heapq
import os
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from trialframe.llm import textbytes as tb

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACE = 32
_NONE = np.int32(2**31 - 1)
_WIDTHS = (6, 10, 16, 32, 64)
_MASK = 2**64 - 1


class Vocabulary:
    """Pieces as byte strings (a word mark is a plain space) with scores, in arrays that ship to workers."""

    def __init__(self, pieces: list[bytes], scores: np.ndarray, byte_ids: np.ndarray):
        """``pieces`` is indexed by id and empty for control and byte pieces; ``byte_ids[b]`` stands for byte b."""
        self.byte_ids = byte_ids.astype(np.int32)
        written = list(pieces)
        for b, i in enumerate(byte_ids):
            written[i] = bytes([b])
        self.sizes = np.array([len(p) for p in written], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(written), np.uint8)
        ids = np.array([i for i, p in enumerate(pieces) if p])
        self.scores = np.asarray(scores, np.float64)
        self.table = tb.HashTable(_hash_all([pieces[i] for i in ids]), ids.astype(np.int32))
        self.longest = max(len(pieces[i].decode("utf-8", "replace")) for i in ids)
        # Merges: each way to cut a piece into two pieces, keyed by both ids, gives the place of
        # the joined piece in the order of merging.
        self.id_at = ids[np.lexsort((ids, -self.scores[ids]))].astype(np.int32)
        place = {int(i): k for k, i in enumerate(self.id_at)}
        known = {pieces[i]: int(i) for i in ids}
        pairs, joined = [], []
        for i in ids:
            for cut in range(1, len(pieces[i])):
                a, b = known.get(pieces[i][:cut]), known.get(pieces[i][cut:])
                if a is not None and b is not None:
                    pairs.append(a << 32 | b)
                    joined.append(place[int(i)])
        self.pair_keys, self.pair_places = np.array(pairs, np.uint64), np.array(joined, np.int32)
        self.merges = tb.HashTable(self.pair_keys, self.pair_places)
        self._lookup: dict[int, int] | None = None

    def merge_places(self) -> dict[int, int]:
        if self._lookup is None:
            self._lookup = dict(zip(self.pair_keys.tolist(), self.pair_places.tolist(), strict=True))
        return self._lookup


def _hash_all(pieces: list[bytes]) -> np.ndarray:
    data = np.frombuffer(b"".join(pieces), np.uint8)
    ends = np.cumsum([len(p) for p in pieces])
    return tb.SpanHashes(data)(np.concatenate([[0], ends[:-1]]), ends)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a SentencePiece model file with byte pieces (default: ``piece_bpe_32k.model`` in TOKENIZER_DIR)."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    n = model.vocab_size()
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)
    pieces = [b"" if special(i) else model.id_to_piece(i).replace("▁", " ").encode() for i in range(n)]
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
    return Vocabulary(pieces, np.array([model.get_score(i) for i in range(n)]), byte_ids)


class Words:
    """The words of a slice of texts: runs of spaces with the characters up to the next space.

    A space is put before each text that is not empty. ``word_of`` gives the distinct word of
    each occurrence; ``first`` and ``last`` are the distinct words' places in ``data``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        lengths = np.diff(offsets)
        full = np.flatnonzero(lengths)
        starts = offsets[full] + np.arange(len(full))
        self.data = np.full(len(data) + len(full), SPACE, np.uint8)
        self.data[np.arange(len(data)) + np.repeat(np.arange(1, len(full) + 1), lengths[full])] = data
        space = self.data == SPACE
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[starts] = True
        at = np.flatnonzero(begins)
        ends = np.append(at[1:], len(self.data))
        self.text_of = full[np.searchsorted(starts, at, "right") - 1]
        hashes = tb.SpanHashes(self.data)(at, ends)
        self.hashes, one, self.word_of = np.unique(hashes, return_index=True, return_inverse=True)
        self.first, self.last = at[one], ends[one]


class Characters:
    """Characters of spans of bytes: byte places of each, and their range per span."""

    def __init__(self, data: np.ndarray, first: np.ndarray, last: np.ndarray):
        index, self.offsets = tb.gather(first, last - first)
        self.data = data[index]
        starts = (self.data & 0xC0) != 0x80
        starts[self.offsets[:-1]] = True
        self.at = np.append(np.flatnonzero(starts), len(self.data))
        self.begin = np.searchsorted(self.at, self.offsets[:-1])
        self.count = np.searchsorted(self.at, self.offsets[1:]) - self.begin


def _place_hash(start, middle, end) -> np.ndarray:
    """Hash of the merge of characters [start, middle) and [middle, end) of a word."""
    return tb.mix((start.astype(np.uint64) << np.uint64(42)) ^ (middle.astype(np.uint64) << np.uint64(21)) ^ end.astype(np.uint64))


def _skipped(key, place: np.ndarray, rate: float) -> np.ndarray:
    """Whether dropout skips the merges with these place hashes in the occurrences with these keys."""
    return (tb.mix(key ^ place) >> np.uint64(11)).astype(np.float64) < rate * 2.0**53


def _mixed(h: int) -> int:
    """``textbytes.mix`` of one plain integer."""
    h = (h ^ h >> 33) * 0xFF51AFD7ED558CCD & _MASK
    h = (h ^ h >> 33) * 0xC4CEB9FE1A85EC53 & _MASK
    return h ^ h >> 33


def merge_by_agenda(symbols: list[int], key: np.uint64, vocab: Vocabulary, rate: float,
                    met: list | None = None) -> tuple[list[int], list[int]]:
    """Merge one word with a priority queue; returns symbol ids and the character where each starts.

    The place hashes of all candidate merges are added to ``met``.
    """
    places, n = vocab.merge_places(), len(symbols)
    ids, start = list(symbols), list(range(n))
    before, after, end = list(range(-1, n - 1)), [*range(1, n), -1], list(range(1, n + 1))
    agenda: list[tuple[int, int, int, int]] = []
    seen: list[int] = []
    own, limit = int(key), rate * 2.0**53

    def offer(a: int, b: int) -> None:
        found = places.get(ids[a] << 32 | ids[b]) if ids[a] >= 0 and ids[b] >= 0 else None
        if found is None:
            return
        if rate > 0 or met is not None:
            where = _mixed((a << 42 ^ b << 21 ^ end[b]) & _MASK)
            seen.append(where)
            if _mixed(own ^ where) >> 11 < limit:
                return
        heapq.heappush(agenda, (found, a, b, end[b]))

    for i in range(n - 1):
        offer(i, i + 1)
    while agenda:
        place, a, b, stop = heapq.heappop(agenda)
        if start[a] < 0 or after[a] != b or end[b] != stop or start[b] < 0:
            continue  # one of the two has been merged meanwhile
        ids[a], end[a], after[a], start[b] = int(vocab.id_at[place]), stop, after[b], -1
        if after[b] >= 0:
            before[after[b]] = a
        if before[a] >= 0:
            offer(before[a], a)
        if after[a] >= 0:
            offer(a, after[a])
    if met is not None and seen:
        met.append(np.array(seen, np.uint64))
    left = [i for i in range(n) if start[i] >= 0]
    return [ids[i] for i in left], left


def merge_in_step(ids: np.ndarray, counts: np.ndarray, keys: np.ndarray, vocab: Vocabulary, rate: float,
                  met: list | None = None):
    """Merge many short words at once, the best pair of each word per step.

    ``ids`` (words, width) holds symbols, -2 beyond a word's end. Returns final ids, the
    character where each symbol starts, and the number of symbols of each word. All candidate
    merges are added to ``met`` as arrays (word, place hash).
    """
    n, width = ids.shape
    out, out_at, out_n = np.full((n, width), -2, np.int32), np.zeros((n, width), np.int32), counts.copy()
    edge = np.broadcast_to(np.arange(width + 1, dtype=np.int32), (n, width + 1)).copy()

    def offers(left, right, a, b, c, row):
        place = np.full(left.shape, _NONE, np.int32)
        at = np.nonzero((left >= 0) & (right >= 0))
        found = vocab.merges(left[at].astype(np.uint64) << np.uint64(32) | right[at].astype(np.uint64))
        ok = found >= 0
        if rate > 0 or met is not None:
            word, where = row[at[0]][ok], _place_hash(a[at][ok], b[at][ok], c[at][ok])
            if met is not None:
                met.append((word, where))
            ok[ok] = ~_skipped(keys[word], where, rate)
        place[tuple(x[ok] for x in at)] = found[ok]
        return place

    rows = np.arange(n)
    best = offers(ids[:, :-1], ids[:, 1:], edge[:, :-2], edge[:, 1:-1], edge[:, 2:], rows)
    while len(rows):
        m = ids.shape[1]
        j = best.argmin(axis=1) if m > 1 else np.zeros(len(rows), int)
        place = best[np.arange(len(rows)), j] if m > 1 else np.full(len(rows), _NONE)
        live = place < _NONE
        if not live.all():
            over = rows[~live]
            out[over, :m], out_at[over, :m] = ids[~live], edge[~live, :-1]
            rows, ids, edge, best, j, place = rows[live], ids[live], edge[live], best[live], j[live], place[live]
            if not len(rows):
                break
        k = np.arange(len(rows))
        columns = np.arange(m - 1)
        shift = columns + (columns > j[:, None])
        ids = np.take_along_axis(ids, shift, 1)
        ids[k, j] = vocab.id_at[place]
        edge = np.take_along_axis(edge, np.arange(m) + (np.arange(m) > j[:, None]), 1)
        best = np.take_along_axis(best, shift[:, :-1], 1)
        out_n[rows] -= 1
        for side, there in ((j - 1, j > 0), (j, j < m - 2)):
            r, s = k[there], side[there]
            if len(r):
                best[r, s] = offers(ids[r, s][:, None], ids[r, s + 1][:, None], edge[r, s][:, None],
                                    edge[r, s + 1][:, None], edge[r, s + 2][:, None], rows[r])[:, 0]
    return out, out_at, out_n


def encode_words(data: np.ndarray, first: np.ndarray, last: np.ndarray, keys: np.ndarray, vocab: Vocabulary, rate: float,
                 met: list | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of the words at [first, last), concatenated, and the offsets of each word in them.

    All candidate merges are added to ``met`` as arrays (word, place hash).
    """
    chars = Characters(data, first, last)
    symbols = vocab.table(tb.SpanHashes(chars.data)(chars.at[:-1], chars.at[1:]))
    n = len(first)
    parts, low = [], 0
    for width in _WIDTHS:
        some = np.flatnonzero((chars.count > low) & (chars.count <= width))
        low = width
        for rows in np.array_split(some, max(1, len(some) * width // 400_000)):
            if not len(rows):
                continue
            inside = np.arange(width) < chars.count[rows, None]
            at = np.minimum(chars.begin[rows, None] + np.arange(width), len(symbols) - 1)
            own_met = None if met is None else []
            ids, place, count = merge_in_step(np.where(inside, symbols[at], -2).astype(np.int32), chars.count[rows],
                                              keys[rows], vocab, rate, own_met)
            if own_met:
                met += [(rows[word], where) for word, where in own_met]
            used = np.arange(width) < count[:, None]
            parts.append((np.repeat(rows, count), ids[used], (chars.begin[rows, None] + place)[used]))
    for row in np.flatnonzero(chars.count > low):
        own = symbols[chars.begin[row]:chars.begin[row] + chars.count[row]].tolist()
        own_met = None if met is None else []
        ids, place = merge_by_agenda(own, keys[row], vocab, rate, own_met)
        if own_met:
            met += [(np.full(len(where), row), where) for where in own_met]
        parts.append((np.full(len(ids), row), np.array(ids, np.int32), chars.begin[row] + np.array(place)))
    if not parts:
        return np.zeros(0, np.int32), np.zeros(n + 1, np.int64)
    owner, ids, place = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(owner, kind="stable")
    owner, ids, place = owner[order], ids[order], place[order]
    # A character without a piece becomes one piece per byte.
    size = np.where(ids < 0, chars.at[place + 1] - chars.at[place], 1)
    index, _ = tb.gather(chars.at[place], size)
    flat = np.where(np.repeat(ids < 0, size), vocab.byte_ids[chars.data[index]], np.repeat(ids, size))
    offsets = np.zeros(n + 1, np.int64)
    np.cumsum(np.bincount(owner, weights=size, minlength=n).astype(np.int64), out=offsets[1:])
    return flat.astype(np.int32), offsets


def encode_occurrences(words: Words, keys: np.ndarray, vocab: Vocabulary, rate: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Piece ids of all segmentations needed, their offsets, and the segmentation of each occurrence of a word.

    ``keys`` has a key for each occurrence. One that skips no merge met without dropout ends like that.
    """
    n = len(words.first)
    met: list | None = [] if rate > 0 else None
    flat, at = encode_words(words.data, words.first, words.last, np.zeros(n, np.uint64), vocab, 0.0, met)
    if not met:
        return flat, at, words.word_of
    word, where = (np.concatenate(x) for x in zip(*met, strict=True))
    where = where[np.argsort(word, kind="stable")]
    count = np.bincount(word, minlength=n)
    begin = np.cumsum(count) - count
    varied = np.zeros(len(keys), bool)
    for some in np.array_split(np.arange(len(keys)), len(keys) // 50_000 + 1):
        own = words.word_of[some]
        index, _ = tb.gather(begin[own], count[own])
        owner = np.repeat(some, count[own])
        varied[owner[_skipped(keys[owner], where[index], rate)]] = True
    own = words.word_of[varied]
    more, more_at = encode_words(words.data, words.first[own], words.last[own], keys[varied], vocab, rate)
    which = words.word_of.copy()
    which[varied] = n + np.arange(len(own))
    return np.concatenate([flat, more]), np.concatenate([at, at[-1] + more_at[1:]]), which


def decode_ids(ids: np.ndarray, ends: np.ndarray, vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of the texts whose piece ids end at ``ends``, without the space put before each."""
    index, at = tb.gather(vocab.starts[ids], vocab.sizes[ids])
    ends = at[ends]
    full = np.diff(ends) > 0
    kept = np.ones(len(index), bool)
    kept[ends[:-1][full]] = False
    return vocab.bytes[index[kept]], ends - np.concatenate([[0], np.cumsum(full)])


def encode_with_dropout(docs: DataFrame, vocab: Vocabulary, rate: float = 0.1, seed: int = 11,
                        key: str = "doc_id", text: str = "text", pieces: str = "pieces",
                        lossless: str | None = None, copy: str | None = None) -> DataFrame:
    """Add the piece ids of each whole text, skipping each candidate merge with probability ``rate``.

    Merges are drawn anew for every occurrence of a word, by a hash of the seed, the row's key and
    the word's number in the text. Rate 0 gives the plain segmentation. A null text gives null
    and an empty text an empty array. Repeated rows get equal pieces, unless ``copy`` names a
    column of whole numbers that tells them apart; it is left out of the result. With
    ``lossless``, a column of that name tells whether decoding the pieces gives the text back.
    Input columns named like the results are replaced.
    """
    keep = [c for c in docs.columns if c not in (pieces, lossless, copy)]
    schema = T.StructType([docs.schema[c] for c in keep] + [T.StructField(pieces, T.ArrayType(T.IntegerType()))]
                          + ([T.StructField(lossless, T.BooleanType())] if lossless else []))
    start = np.uint64(seed * 2 + 1) * np.uint64(0x9E3779B1)

    def run(batches):
        for whole in batches:
            for part in tb.slices(whole, text, tb.SLICE_BYTES // 2):
                data, offsets = tb.flat(part.column(text))
                names, name_at = tb.flat(part.column(key).cast(pa.string()))
                row_key = tb.SpanHashes(names)(name_at[:-1], name_at[1:]) ^ start
                if copy:
                    row_key = row_key ^ tb.mix(part.column(copy).to_numpy().astype(np.uint64))
                words = Words(data, offsets)
                nth = np.arange(len(words.text_of)) - np.searchsorted(words.text_of, words.text_of)
                flat, at, which = encode_occurrences(words, tb.mix(row_key[words.text_of] + nth.astype(np.uint64)), vocab, rate)
                index, ends = tb.gather(at[which], np.diff(at)[which])
                ends = ends[np.searchsorted(words.text_of, np.arange(part.num_rows + 1))].astype(np.int32)
                nulls = part.column(text).is_null()
                ids = flat[index]
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids), mask=nulls if part.column(text).null_count else None)
                extra = [lists]
                if lossless:
                    again, at = decode_ids(ids, ends, vocab)
                    same = [again[a:b].tobytes() == data[c:d].tobytes()
                            for a, b, c, d in zip(at[:-1], at[1:], offsets[:-1], offsets[1:], strict=True)]
                    extra.append(pa.array(same, pa.bool_()))
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in keep], *extra], names=schema.names)

    return docs.select(*keep, *([copy] if copy else [])).mapInArrow(run, schema)


def decode_pieces(encoded: DataFrame, vocab: Vocabulary, pieces: str = "pieces", text: str = "decoded") -> DataFrame:
    """Add the text that an array of piece ids stands for; null stays null."""
    keep = [c for c in encoded.columns if c != text]
    schema = T.StructType([encoded.schema[c] for c in keep] + [T.StructField(text, T.StringType())])

    def run(batches):
        for whole in batches:
            for a in range(0, whole.num_rows, 512):
                part = whole.slice(a, 512)
                column = part.column(pieces)
                ids = column.flatten().to_numpy(zero_copy_only=False)
                counts = np.where(column.is_null().to_numpy(zero_copy_only=False), 0,
                                  column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                data, ends = decode_ids(ids, np.concatenate([[0], np.cumsum(counts)]), vocab)
                texts = pa.Array.from_buffers(pa.string(), part.num_rows,
                                              [column.is_valid().buffers()[1], pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[*keep, text])

    return encoded.select(*keep).mapInArrow(run, schema)
