"""Counting the pieces of texts under a unigram piece model with dynamic programming over a trie.

The best segmentation of a word maximises the sum of its pieces' log-probabilities. Its score
at a character depends only on the characters before, so words that share a prefix share the
scores. The distinct words of a slice of texts form a trie, which is worked through level by
level: each node is scored once from its ancestors, and the node where a word ends holds the
word's piece count. Very long words, as in languages written without spaces, share no prefix
worth a level of its own and are scored one after the other.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from trialframe.llm import textbytes as tb
from trialframe.llm.pieces import Characters, Vocabulary, Words

cloudpickle.register_pickle_by_value(sys.modules[__name__])


#: Characters of the longest words that enter the trie, and characters of longer ones handled at a time.
TRIE_DEPTH, BLOCK = 64, 50_000


def rank_scores(vocab: Vocabulary) -> np.ndarray:
    """Log-probabilities by piece id under Zipf's law: the k-th piece in merge order has weight 1 / k.

    A merge-type vocabulary file holds an order of its pieces and no probabilities.
    """
    scores = np.full(len(vocab.sizes), -np.inf)
    n = len(vocab.id_at)
    scores[vocab.id_at] = -np.log(np.arange(1, n + 1)) - np.log(np.sum(1 / np.arange(1, n + 1)))
    return scores


def count_word_pieces(words: Words, vocab: Vocabulary, scores: np.ndarray, byte_score: float) -> np.ndarray:
    """Number of pieces in the best segmentation of each distinct word; fewer pieces win a tie.

    A character without a piece of its own may be written as its bytes at ``byte_score`` each.
    """
    chars = Characters(words.data, words.first, words.last)
    spans = tb.SpanHashes(chars.data)
    n = len(words.first)
    result = np.zeros(n, np.int64)
    single = vocab.table(spans(chars.at[:-1], chars.at[1:]))
    node = {0: np.zeros(n, np.int32)}  # of each word, for the last levels
    best, count = {0: np.zeros(1)}, {0: np.zeros(1, np.int64)}
    for row in np.flatnonzero(chars.count > TRIE_DEPTH):
        result[row] = _count_long_word(chars, int(chars.begin[row]), int(chars.count[row]), spans, vocab, scores, byte_score)
    alive, depth = np.flatnonzero(chars.count <= TRIE_DEPTH), 0
    while len(alive):
        depth += 1
        alive = alive[chars.count[alive] >= depth]
        if not len(alive):
            break
        start, end = chars.at[chars.begin[alive]], chars.at[chars.begin[alive] + depth]
        _, one, inverse = np.unique(spans(start, end), return_index=True, return_inverse=True)
        own = np.zeros(n, np.int32) if depth == 1 else node[depth - 1].copy()
        own[alive] = inverse
        node[depth] = own
        word = alive[one]  # one word that runs through each node
        stop = end[one]
        last = chars.begin[word] + depth - 1
        size = chars.at[last + 1] - chars.at[last]
        above = node[depth - 1][word]
        missing = single[last] < 0
        score = np.where(missing, best[depth - 1][above] + size * byte_score, -np.inf)
        pieces = np.where(missing, count[depth - 1][above] + size, 0)
        for length in range(1, min(depth, vocab.longest) + 1):
            piece = vocab.table(spans(chars.at[last + 1 - length], stop))
            hit = np.flatnonzero(piece >= 0)
            if not len(hit):
                continue
            above = node[depth - length][word[hit]]
            s, c = best[depth - length][above] + scores[piece[hit]], count[depth - length][above] + 1
            better = (s > score[hit]) | ((s == score[hit]) & (c < pieces[hit]))
            score[hit[better]], pieces[hit[better]] = s[better], c[better]
        best[depth], count[depth] = score, pieces
        ended = alive[chars.count[alive] == depth]
        result[ended] = pieces[own[ended]]
        for old in (depth - vocab.longest,):
            node.pop(old, None), best.pop(old, None), count.pop(old, None)
    return result


def _count_long_word(chars: Characters, begin: int, n: int, spans: tb.SpanHashes, vocab: Vocabulary, scores: np.ndarray,
                     byte_score: float) -> int:
    """Number of pieces of one word of ``n`` characters; pieces are looked up for a block of characters at once."""
    best, count = [0.0] * (n + 1), [0] * (n + 1)
    for low in range(0, n, BLOCK):
        ends = np.arange(low + 1, min(n, low + BLOCK) + 1)
        options: list[list] = [[] for _ in ends]
        for length in range(1, vocab.longest + 1):
            whole = ends[ends >= length]
            piece = vocab.table(spans(chars.at[begin + whole - length], chars.at[begin + whole]))
            hit = np.flatnonzero(piece >= 0)
            for end, score in zip(whole[hit].tolist(), scores[piece[hit]].tolist(), strict=True):
                options[end - low - 1].append((length, score))
        sizes = np.diff(chars.at[begin + low:begin + low + len(ends) + 1]).tolist()
        for end, size, found in zip(ends.tolist(), sizes, options, strict=True):
            top, pieces = -np.inf, 0
            if not found or found[0][0] != 1:
                top, pieces = best[end - 1] + size * byte_score, count[end - 1] + size
            for length, score in found:
                s, c = best[end - length] + score, count[end - length] + 1
                if s > top or (s == top and c < pieces):
                    top, pieces = s, c
            best[end], count[end] = top, pieces
    return count[n]


def count_pieces(docs: DataFrame, vocab: Vocabulary, scores: np.ndarray | None = None, text: str = "text",
                 count: str = "n_pieces", words: str = "n_words") -> DataFrame:
    """Add the number of pieces and of words of each whole text.

    Null and empty texts have 0 of both. Repeated rows get equal counts. Input columns named
    like the results are replaced.
    """
    scores = rank_scores(vocab) if scores is None else scores
    byte_score = float(scores[np.isfinite(scores)].min()) - 10.0
    keep = [c for c in docs.columns if c not in (count, words)]
    schema = T.StructType([docs.schema[c] for c in keep] + [T.StructField(count, T.LongType()), T.StructField(words, T.LongType())])

    def run(batches):
        for whole in batches:
            for part in tb.slices(whole, text, 2 * tb.SLICE_BYTES):
                found = Words(*tb.flat(part.column(text)))
                each = count_word_pieces(found, vocab, scores, byte_score)[found.word_of]
                total = np.bincount(found.text_of, weights=each, minlength=part.num_rows).astype(np.int64)
                number = np.bincount(found.text_of, minlength=part.num_rows).astype(np.int64)
                rest = [part.column(c) for c in keep]
                yield pa.RecordBatch.from_arrays([*rest, pa.array(total), pa.array(number)], names=[*keep, count, words])

    return docs.select(*keep).mapInArrow(run, schema)
