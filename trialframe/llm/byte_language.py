"""Language identification with a small convolutional network over bytes.

A text is cut into windows of a fixed number of bytes. Each byte gets a learned vector,
filters of several widths slide over the vectors, the largest response of each filter in the
window is kept, and a softmax layer turns these into language probabilities. The network is
trained with numpy on a bounded sample of labelled texts and then applied to every window of
every text in Arrow batches.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialframe.llm import textbytes as tb
from trialframe.llm.sampling import bounded_rows, whole_texts

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """Weights: ``vectors`` (256, d), per width a (width * d, filters) matrix, and the softmax layer."""

    languages: list[str]
    window: int
    widths: tuple[int, ...]
    vectors: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def features(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of each filter in each window, and where it starts."""
        n, size = windows.shape
        d = self.vectors.shape[1]
        seen = self.vectors[windows].reshape(n, size * d)
        best, at = [], []
        for width, f in zip(self.widths, self.filters, strict=True):
            spans = np.lib.stride_tricks.as_strided(seen, (n, size - width + 1, width * d),
                                                    (seen.strides[0], seen.strides[1] * d, seen.strides[1]))
            out = np.ascontiguousarray(spans).reshape(-1, width * d) @ f
            out = out.reshape(n, size - width + 1, -1)
            best.append(out.max(axis=1))
            if self.training:
                at.append(out.argmax(axis=1))
        return np.concatenate(best, axis=1) + self.bias, np.concatenate(at, axis=1) if at else np.zeros(0)

    training = False

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        z = np.maximum(self.features(windows)[0], 0) @ self.weights + self.offset
        z = z - z.max(axis=1, keepdims=True)
        return z - np.log(np.exp(z).sum(axis=1, keepdims=True))


def cut_windows(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows covering each text whole: (windows, text of each window, bytes of text in it).

    The last window of a text is filled up with spaces.
    """
    lengths = np.diff(offsets)
    counts = -(-lengths // size)
    owner = np.repeat(np.arange(len(lengths)), counts)
    first = np.cumsum(counts) - counts
    start = offsets[owner] + (np.arange(len(owner)) - first[owner]) * size
    filled = np.minimum(offsets[owner + 1] - start, size)
    at = start[:, None] + np.arange(size)
    inside = np.arange(size) < filled[:, None]
    padded = np.concatenate([data, np.full(1, 32, np.uint8)])
    return np.where(inside, padded[np.minimum(at, len(data))], np.uint8(32)), owner, filled


def train_byte_network(texts: list[str], labels: list[str], window: int = 128, widths: tuple[int, ...] = (2, 3, 4),
                       vector: int = 8, filters: int = 12, epochs: int = 6, batch: int = 64,
                       rate: float = 0.01, seed: int = 5) -> ByteNetwork:
    """Fit the network with Adam on all windows of each text; the same inputs give the same weights."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    code = {x: i for i, x in enumerate(languages)}
    X, y = [], []
    for text, label in zip(texts, labels, strict=True):
        raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        windows, _, filled = cut_windows(raw, np.array([0, len(raw)]), window)
        use = np.flatnonzero(filled >= min(16, len(raw)))
        if len(use):
            X.append(windows[use])
            y += [code[label]] * len(use)
    X, y = np.concatenate(X), np.array(y)
    k = len(widths) * filters
    scale = lambda *shape: rng.normal(0, (2 / shape[0]) ** 0.5, shape).astype(np.float32)
    net = ByteNetwork(languages, window, widths, rng.normal(0, 0.5, (256, vector)).astype(np.float32),
                      [scale(w * vector, filters) for w in widths], np.zeros(k, np.float32), scale(k, len(languages)),
                      np.zeros(len(languages), np.float32))
    net.training = True
    # Each class gets the same total weight, so rare languages are learned too.
    share = np.bincount(y, minlength=len(languages)).astype(np.float32)
    importance = (len(y) / np.maximum(share, 1) / len(languages))[y].astype(np.float32)
    params = [net.vectors, *net.filters, net.bias, net.weights, net.offset]
    m, v, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(y)), max(1, len(y) // batch)):
            x, t, n = X[rows], y[rows], len(rows)
            pooled, at = net.features(x)
            hidden = np.maximum(pooled, 0)
            z = hidden @ net.weights + net.offset
            p = np.exp(z - z.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(n), t] -= 1
            p *= importance[rows][:, None] / n
            back = (p @ net.weights.T) * (pooled > 0)
            grads_f, grad_vectors = [], np.zeros_like(net.vectors)
            for i, width in enumerate(widths):
                part = slice(i * filters, (i + 1) * filters)
                spans = x[np.arange(n)[:, None, None], at[:, part, None] + np.arange(width)]  # text, filter, width
                g = back[:, part]
                seen = net.vectors[spans].reshape(n, filters, -1)
                grads_f.append(np.einsum("nf,nfk->kf", g, seen))
                np.add.at(grad_vectors, spans, (g[:, :, None] * net.filters[i].T).reshape(n, filters, width, vector))
            grads = [grad_vectors, *grads_f, back.sum(axis=0), hidden.T @ p, p.sum(axis=0)]
            step += 1
            for j, (w, g) in enumerate(zip(params, grads, strict=True)):
                m[j] = 0.9 * m[j] + 0.1 * g
                v[j] = 0.999 * v[j] + 0.001 * g * g
                w -= (rate * (m[j] / (1 - 0.9**step)) / (np.sqrt(v[j] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    net.training = False
    return net


def fit_language_network(docs: DataFrame, usable: Column, key: str = "doc_id", text: str = "text", lang: str = "lang",
                         per_label: int = 600, characters: int = 500_000, **settings) -> ByteNetwork | None:
    """Train on whole texts of the ``usable`` rows: of each language about ``per_label``, or fewer with ``characters`` in all; None without any.

    Rows with a null language or a text without letters teach nothing.
    """
    rows = docs.filter(usable & F.col(lang).isNotNull())
    sample = whole_texts(bounded_rows(rows, key, lang, per_label), text, lang, characters)
    return train_byte_network([t for t, _ in sample], [x for _, x in sample], **settings) if sample else None


def least_certainty(docs: DataFrame, net: ByteNetwork, usable: Column, key: str = "doc_id", text: str = "text",
                    lang: str = "lang", per_label: int = 600) -> float:
    """Certainty below which the network does not know a text's language; 0 without labelled ``usable`` rows.

    It lies half way between a mere guess and what 99 of 100 labelled texts reach that the
    network has not learned from. All of these texts are read. Those of a language with over 1.5 * ``per_label``
    share the weight of that many, so languages count much alike. The certainty they reach is counted in steps of 0.0001.
    """
    rows = docs.filter(usable & F.col(lang).isNotNull()).select(text, lang)
    steps = (identify_language(rows, net, text).filter(F.col("lang_pred") != UNKNOWN)
             .groupBy(lang, F.floor(F.col("score") * 10_000).alias("_step")).agg(F.count(F.lit(1)).alias("_n")))
    # At most 10,001 rows per language from here on.
    weight = F.least(F.lit(1.0), 1.5 * per_label / F.sum("_n").over(Window.partitionBy(lang)))
    weighed = steps.withColumn("_weight", F.col("_n") * weight).groupBy("_step").agg(F.sum("_weight").alias("_weight"))
    share = F.sum("_weight").over(Window.orderBy("_step")) / F.sum("_weight").over(Window.partitionBy())
    usual = weighed.withColumn("_share", share).filter("_share >= 0.01").agg(F.min("_step") / 10_000).first()[0]
    guess = 1 / len(net.languages)
    return 0.0 if usual is None else min(usual, (guess + usual) / 2)


def identify_language(docs: DataFrame, net: ByteNetwork | None, text: str = "text", language: str = "lang_pred",
                      score: str = "score") -> DataFrame:
    """Add the most likely language of each whole text and its probability.

    Log-probabilities of all windows of a text are averaged by their bytes. A text that is
    null or has no letters, or any text if ``net`` is None, gets ``und`` and 0. Input columns
    named like the two results are replaced.
    """
    keep = [c for c in docs.columns if c not in (language, score)]
    schema = T.StructType([docs.schema[c] for c in keep] + [T.StructField(language, T.StringType()),
                                                           T.StructField(score, T.DoubleType())])
    if net is None:
        return docs.select(*keep, F.lit(UNKNOWN).alias(language), F.lit(0.0).alias(score))

    def run(batches):
        for whole in batches:
            for part in tb.slices(whole, text):
                data, offsets = tb.flat(part.column(text))
                windows, owner, filled = cut_windows(data, offsets, net.window)
                n = part.num_rows
                total = np.zeros((n, len(net.languages)))
                for a in range(0, len(owner), 256):
                    log_p = net.log_probabilities(windows[a:a + 256]) * filled[a:a + 256, None]
                    np.add.at(total, owner[a:a + 256], log_p)
                mean = total / np.maximum(np.diff(offsets), 1)[:, None]
                p = np.exp(mean - mean.max(axis=1, keepdims=True))
                p /= p.sum(axis=1, keepdims=True)
                known = pc.fill_null(pc.match_substring_regex(part.column(text), r"\p{L}"), False).to_numpy(zero_copy_only=False)
                best = p.argmax(axis=1)
                names = np.where(known, np.array(net.languages, object)[best], UNKNOWN)
                values = np.where(known, p[np.arange(n), best], 0.0)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.string()), pa.array(values)],
                                                 names=[*keep, language, score])

    return docs.select(*keep).mapInArrow(run, schema)
