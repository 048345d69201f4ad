"""Loops of words against a search over every period."""

import re

import numpy as np

from trialframe.llm import word_loops


def loops_by_search(words, copies=4, least=6):
    """Every stretch with its smallest period, by trying all periods and places."""
    found = {}
    n = len(words)
    for q in range(1, n // copies + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(least, copies * q) and (i, j + q) not in found:
                found[i, j + q] = q  # smaller periods come first
            i = j + 1
    return sorted((i, j - i, q) for (i, j), q in found.items())


def test_loops_equal_a_search_over_every_period(spark):
    rng = np.random.default_rng(8)  # made-up texts: short vocabularies, so that loops touch, nest and end anywhere
    texts = [None, "", " \t\n", "a", "x " * 4000, "a b " * 3 + "a b", "é è " * 5 + "é", "a\x0bb\x0ca\rb a b a b"]
    for n in range(120):
        vocabulary = [f"w{i}" for i in range(2 + n % 5)]
        words = list(rng.choice(vocabulary, rng.integers(1, 60)))
        for _ in range(rng.integers(0, 4)):
            at = int(rng.integers(0, len(words)))
            words[at:at] = words[at:at + int(rng.integers(1, 7))] * int(rng.integers(2, 9))
        texts.append("  ".join(words))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(3, "a", "clash"), (None, "b " * 7, None)],
                                 "doc_id long, text string, loops string").repartition(3)
    rows = word_loops.collapse_loops(docs).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", "b " * 7 if r.doc_id is None else texts[r.doc_id] or "")
        loops = loops_by_search(words)
        assert [tuple(x) for x in r.loops] == loops
        gone = {i for s, length, q in loops for i in range(s + q, s + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_report_names_the_strongest_loop(spark):
    docs = spark.createDataFrame([(1, "a a a a a a a x " + "b c " * 4), (2, "b c " * 4 + "x " + "d e " * 4), (3, "none")], "doc_id long, text string")
    got = {r.doc_id: r for r in word_loops.loop_report(docs).collect()}
    assert (got[1].n_runs, got[1].start, got[1].length, got[1].period, got[1].exponent_milli) == (2, 0, 7, 1, 7000)
    assert (got[2].n_runs, got[2].start, got[2].exponent_milli) == (2, 0, 4000)
    assert (got[3].n_runs, got[3].start, got[3].exponent_milli) == (0, None, None) and got[3].runs_sha256
    assert word_loops.loop_report(docs.limit(0)).count() == 0
