"""Toxicity scores from a bag of subwords.

Every word is broken into short runs of bytes, each with a learned vector. The vectors of a
passage are averaged and a linear softmax layer scores the average; vectors and layer are
trained jointly with numpy. Misspelt or newly built words share most of their subwords with
known ones, so they score alike.

A text is labelled as a whole, but abuse stands in a few of its words. So a text is scored by
its most toxic passage, and training picks that passage anew in every pass over the sample.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialframe.llm import textbytes as tb
from trialframe.llm.sampling import bounded_rows, whole_texts

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIZES = (3, 4, 5, 6)
#: Bytes of a passage, and the distance between the starts of neighbouring passages.
PASSAGE, STEP = 16, 4


def _letters() -> np.ndarray:
    """Byte table: letters in lower case, digits and bytes of non-ASCII characters as they are, the rest a space."""
    table = np.full(256, 32, np.uint8)
    for b in range(256):
        if chr(b).isascii() and chr(b).isalnum():
            table[b] = ord(chr(b).lower())
        elif b >= 128:
            table[b] = b
    return table


_LETTERS = _letters()


def subwords(data: np.ndarray, offsets: np.ndarray, bits: int) -> list[np.ndarray]:
    """Bucket of the subword of each size that starts at each byte, 0 where there is none.

    Subwords lie in one word of one text; a space before or after the word may be part of them.
    Texts are laid out with a space before and after each (see ``spaced``).
    """
    seen = _LETTERS[data].astype(np.uint32)
    space = np.concatenate([[0], np.cumsum(seen == 32)])
    out, h, n = [], seen.copy(), len(seen)
    for size in range(2, max(SIZES) + 1):
        m = max(n - size + 1, 0)
        h = h[:m] * np.uint32(16777619) ^ seen[size - 1:size - 1 + m] * np.uint32(2246822519)
        if size in SIZES:
            bucket = ((h ^ (h >> np.uint32(15))) * np.uint32(2654435761)) >> np.uint32(32 - bits)
            inner = space[size - 1:size - 1 + m] == space[1:1 + m]
            out.append(np.concatenate([np.where(inner, bucket | np.uint32(1), 0), np.zeros(n - m, np.uint32)]).astype(np.int32))
    return out


def spaced(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with a space before and after each."""
    n = len(offsets) - 1
    lengths = np.diff(offsets)
    out = np.full(len(data) + 2 * n, 32, np.uint8)
    out[np.arange(len(data)) + np.repeat(2 * np.arange(n) + 1, lengths)] = data
    return out, offsets + 2 * np.arange(n + 1)


def passages(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, text) of passages that cover every text whole."""
    lengths = np.diff(offsets)
    counts = np.maximum(1, -(-(lengths - PASSAGE) // STEP) + 1)
    owner = np.repeat(np.arange(len(lengths)), counts)
    start = offsets[owner] + (np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]) * STEP
    return start, np.minimum(start + PASSAGE, offsets[owner + 1]), owner


@dataclass
class SubwordBag:
    """The trained model as one number per bucket: its vector seen through the softmax layer, and the layer's offset."""

    bits: int
    weight: np.ndarray
    offset: float

    def passage_scores(self, grams: list[np.ndarray], start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Log-odds of each passage; minus infinity for one without subwords."""
        total = np.zeros(len(grams[0]) + 1)
        number = np.zeros(len(grams[0]) + 1, np.int64)
        for g in grams:
            total[1:] += self.weight[g]
            number[1:] += g > 0
        np.cumsum(total, out=total)
        np.cumsum(number, out=number)
        n = number[end] - number[start]
        return np.where(n > 0, (total[end] - total[start]) / np.maximum(n, 1) + self.offset, -np.inf)


def train_subword_bag(texts: list[str], toxic: list[int], bits: int = 17, vector: int = 8, epochs: int = 6,
                      batch: int = 64, rate: float = 0.02, seed: int = 9) -> SubwordBag:
    """Fit vectors and softmax layer with Adagrad steps; the same inputs give the same model."""
    rng = np.random.default_rng(seed)
    y = np.array(toxic, np.int64)
    raw = [t.encode("utf-8", "replace") for t in texts]
    data, offsets = spaced(np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], np.cumsum([len(r) for r in raw])]))
    grams = subwords(data, offsets, bits)
    start, end, owner = passages(offsets)
    first = np.searchsorted(owner, np.arange(len(y)))

    # Which passages to learn from first: subwords that more toxic than clean texts contain.
    text_of = np.repeat(np.arange(len(y)), np.diff(offsets))
    seen = np.zeros((2, 1 << bits))
    for some in np.array_split(np.arange(len(text_of)), len(text_of) // 500_000 + 1):
        for g in grams:
            pairs = np.unique(text_of[some] * (1 << bits) + g[some])
            np.add.at(seen, (y[pairs >> bits], pairs & ((1 << bits) - 1)), 1)
    del text_of
    share = y.mean()  # five more texts with the usual share keep rare subwords near 0
    odds = np.log((seen[1] + 5 * share) / (seen[0] + 5 * (1 - share))) - np.log(share / (1 - share))
    odds[0] = 0
    model = SubwordBag(bits, odds, 0.0)

    vectors = rng.normal(0, 0.1, (1 << bits, vector)).astype(np.float32)
    layer, bias = rng.normal(0, 0.5, (vector, 2)).astype(np.float32), np.zeros(2, np.float32)
    sums = [np.full(p.shape, 1e-6, np.float32) for p in (vectors, layer, bias)]
    stacked = np.stack(grams, axis=1)
    grams = list(stacked.T)
    span = np.arange(PASSAGE)
    for _ in range(epochs):
        scores = model.passage_scores(grams, start, end)
        top = np.lexsort((-scores, owner))[first]
        # Besides the most toxic passage of each text, any other passage of a clean text is clean.
        clean = np.flatnonzero(y[owner] == 0)
        chosen = np.concatenate([top, rng.choice(clean, min(len(clean), len(y)))]) if len(clean) else top
        chosen = chosen[np.isfinite(scores[chosen])]
        for rows in np.array_split(rng.permutation(chosen), max(1, len(chosen) // batch)):
            at = start[rows, None] + span
            inside = at < end[rows, None]
            g = np.where(inside[:, :, None], stacked[np.minimum(at, len(stacked) - 1)], 0).reshape(len(rows), -1)
            used = g > 0
            n = np.maximum(used.sum(axis=1, keepdims=True), 1)
            mean = (vectors[g] * used[:, :, None]).sum(axis=1) / n
            z = mean @ layer + bias
            p = np.exp(z - z.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(rows)), y[owner[rows]]] -= 1
            back = (p @ layer.T) / n
            buckets, where = np.unique(g[used], return_inverse=True)
            each = np.repeat(back, used.sum(axis=1), axis=0)
            grad = np.stack([np.bincount(where, weights=each[:, k], minlength=len(buckets)) for k in range(vector)], axis=1)
            for w, s, d, i in ((vectors, sums[0], grad, buckets), (layer, sums[1], mean.T @ p, slice(None)), (bias, sums[2], p.sum(axis=0), slice(None))):
                s[i] += d * d
                w[i] -= 5 * rate * d / np.sqrt(s[i])
        weight = (vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float64)
        weight[0] = 0
        weight[seen.sum(axis=0) < 3] = 0  # buckets of one or two texts say nothing about others
        model = SubwordBag(bits, weight, float(bias[1] - bias[0]))
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                 per_label: int = 2000, characters: int = 3_000_000, **settings) -> SubwordBag | None:
    """Train on whole texts: of each label about ``per_label``, or fewer with ``characters`` in all; None unless labels 0 and 1 occur.

    ``labels`` has one row per labelled key; of repeated keys the highest label counts. The
    keys to learn from are picked first, so only their texts leave the documents.
    """
    each = labels.filter(F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).alias("_label"))
    picked = bounded_rows(each, key, "_label", per_label)
    rows = docs.select(key, text).join(F.broadcast(picked), key)
    sample = whole_texts(rows, text, "_label", characters)
    if len({x for _, x in sample}) < 2:
        return None
    return train_subword_bag([t for t, _ in sample], [int(x) for _, x in sample], **settings)


def score_toxicity(docs: DataFrame, model: SubwordBag | None, text: str = "text", score: str = "score") -> DataFrame:
    """Add the toxicity (0 to 1) of the most toxic passage of each whole text.

    Texts that are null or have no words score 0, as does every text if ``model`` is None. An
    input column named like the result is replaced.
    """
    keep = [c for c in docs.columns if c != score]
    if model is None:
        return docs.select(*keep, F.lit(0.0).alias(score))
    schema = T.StructType([docs.schema[c] for c in keep] + [T.StructField(score, T.DoubleType())])

    def run(batches):
        for whole in batches:
            for part in tb.slices(whole, text):
                data, offsets = spaced(*tb.flat(part.column(text)))
                start, end, owner = passages(offsets)
                odds = model.passage_scores(subwords(data, offsets, model.bits), start, end)
                best = np.maximum.reduceat(odds, np.searchsorted(owner, np.arange(part.num_rows)))
                values = 1 / (1 + np.exp(-np.clip(best, -700, 700)))
                values = np.where(np.isfinite(best), values, 0.0)
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in keep], pa.array(values)], names=[*keep, score])

    return docs.select(*keep).mapInArrow(run, schema)
