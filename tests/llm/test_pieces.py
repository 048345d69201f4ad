"""Piece encoding against the public library and a queue-based merge; piece counts against plain dynamic programming."""

import os

import numpy as np
import pytest

from trialframe.llm import piece_counts, pieces, textbytes

# Made up for the test: odd spacing, characters outside the vocabulary, and long runs.
TEXTS = ["Hello world", "", None, " ", "  two  spaces ", "tab\tand\nline\r\n", "Größe élève señor", "▁mark▁ ▁", "𝔘𝔫𝔦 ﬁ 漢字 ꧁꧂",
         "a" * 300, "x" * 61 + " " * 70 + "end", "internationalisation of misunderstandings " * 5, "\x00\x01 zero", "Hello world",
         "ab" * 2000]


@pytest.fixture(scope="module")
def vocab():
    return pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library():
    sp = pytest.importorskip("sentencepiece")
    return sp.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, pieces string").repartition(3)


def test_plain_segmentation_equals_the_library(spark, vocab, library):
    got = {r.doc_id: r.pieces for r in pieces.encode_with_dropout(table(spark, TEXTS), vocab, rate=0.0).collect()}
    for i, text in enumerate(TEXTS):
        # The library cannot tell a word mark in the text from a space.
        if text is None:
            assert got[i] is None
        elif "▁" not in text:
            assert got[i] == library.encode(text), text


@pytest.mark.parametrize("rate", [0.0, 0.1, 0.5, 1.0])
def test_decoding_restores_every_text(spark, vocab, rate):
    encoded = pieces.encode_with_dropout(table(spark, TEXTS), vocab, rate=rate)
    got = {r.doc_id: r.decoded for r in pieces.decode_pieces(encoded, vocab).collect()}
    assert got == dict(enumerate(TEXTS))


def test_dropout_varies_by_seed_and_row_but_repeats(spark, vocab):
    texts = ["understanding international organisations"] * 40
    first = [r.pieces for r in pieces.encode_with_dropout(table(spark, texts), vocab, rate=0.3, seed=1).orderBy("doc_id").collect()]
    again = [r.pieces for r in pieces.encode_with_dropout(table(spark, texts), vocab, rate=0.3, seed=1).orderBy("doc_id").collect()]
    other = [r.pieces for r in pieces.encode_with_dropout(table(spark, texts), vocab, rate=0.3, seed=2).orderBy("doc_id").collect()]
    assert first == again and first != other
    assert len({tuple(x) for x in first}) > 3


def test_dropout_draws_anew_for_every_occurrence(spark, vocab):
    text = "understanding " * 3000
    got = pieces.encode_with_dropout(table(spark, [text]), vocab, rate=0.1).first().pieces
    mark = int(vocab.table(pieces._hash_all([b" "]))[0])
    starts = [i for i, p in enumerate(got) if p == mark or vocab.bytes[vocab.starts[p]] == 32]
    assert len({tuple(got[a:b]) for a, b in zip(starts, starts[1:], strict=False)}) > 20

    # Sharing work must not change what each occurrence would get alone.
    data = np.frombuffer(("the international " * 50 + "ab" * 60).encode(), np.uint8)
    words = pieces.Words(data, np.array([0, len(data)]))
    keys = np.arange(1, len(words.text_of) + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    flat, at, which = pieces.encode_occurrences(words, keys, vocab, 0.1)
    alone, alone_at = pieces.encode_words(words.data, words.first[words.word_of], words.last[words.word_of], keys, vocab, 0.1)
    for i, w in enumerate(which):
        assert flat[at[w]:at[w + 1]].tolist() == alone[alone_at[i]:alone_at[i + 1]].tolist()


def test_merging_in_step_equals_the_agenda(vocab):
    rng = np.random.default_rng(1)
    symbols = [int(vocab.table(pieces._hash_all([c.encode()]))[0]) for c in "aeinrst hodlu"]
    for width in (1, 2, 5, 12):
        ids = rng.choice(symbols, (200, width)).astype(np.int32)
        counts = rng.integers(1, width + 1, 200)
        ids[np.arange(width) >= counts[:, None]] = -2
        keys = rng.integers(0, 2**63, 200).astype(np.uint64)
        for rate in (0.0, 0.2):
            out, at, n = pieces.merge_in_step(ids, counts, keys, vocab, rate)
            for r in range(200):
                want = pieces.merge_by_agenda(ids[r, :counts[r]].tolist(), keys[r], vocab, rate)
                assert (out[r, :n[r]].tolist(), at[r, :n[r]].tolist()) == want


def plain_count(text: str, vocab, scores, byte_score) -> int:
    """Textbook Viterbi over the characters of one text with a space in front."""
    if not text:
        return 0
    text = " " + text
    index = {vocab.bytes[s:s + n].tobytes(): i for i, (s, n) in enumerate(zip(vocab.starts, vocab.sizes, strict=True)) if np.isfinite(scores[i])}
    best = [(0.0, 0)] + [None] * len(text)
    for end in range(1, len(text) + 1):
        options = []
        for start in range(max(0, end - vocab.longest), end):
            i = index.get(text[start:end].encode())
            if i is not None:
                options.append((best[start][0] + scores[i], -best[start][1] - 1))
        size = len(text[end - 1].encode())
        if text[end - 1].encode() not in index:
            options.append((best[end - 1][0] + size * byte_score, -best[end - 1][1] - size))
        score, count = max(options)
        best[end] = (score, -count)
    return best[-1][1]


def test_piece_counts_equal_plain_dynamic_programming(spark, vocab):
    scores = piece_counts.rank_scores(vocab)
    byte_score = float(scores[np.isfinite(scores)].min()) - 10
    texts = [*TEXTS, "漢字仮名交じり文を空白なしで書く" * 60, "unbrokenrunofletters" * 90]
    got = {r.doc_id: (r.n_pieces, r.n_words) for r in piece_counts.count_pieces(table(spark, texts), vocab).collect()}
    for i, text in enumerate(texts):
        assert got[i][0] == plain_count(text, vocab, scores, byte_score), text
        assert (got[i][1] > 0) == bool(text)


def test_empty_table(spark, vocab):
    empty = table(spark, [None]).limit(0)
    assert pieces.decode_pieces(pieces.encode_with_dropout(empty, vocab), vocab).count() == 0
    assert piece_counts.count_pieces(empty, vocab).count() == 0


def test_span_hashes_and_table():
    data = np.frombuffer(b"abcabcab\0\0abc", np.uint8)
    h = textbytes.SpanHashes(data)
    at = np.array([0, 3, 10, 1, 8, 8])
    ends = np.array([3, 6, 13, 4, 9, 10])
    got = h(at, ends)
    assert got[0] == got[1] == got[2] and len(set(got.tolist())) == 4
    keys = np.random.default_rng(0).integers(1, 2**63, 5000).astype(np.uint64)
    t = textbytes.HashTable(keys, np.arange(5000, dtype=np.int32))
    assert (t(keys) == np.arange(5000)).all() and (t(keys + np.uint64(1)) == -1).all()
