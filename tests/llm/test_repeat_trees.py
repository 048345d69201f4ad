"""Removed passages against a dictionary of every passage."""

import re

import numpy as np
import pytest

from trialframe.llm import repeat_trees


def expected(docs, window=13):
    """{doc_id: (words, words left)} by listing every passage with its earliest document."""
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in docs]
    earliest = {}
    for i, w in split:
        for k in range(len(w) - window + 1):
            if i is not None:
                p = tuple(w[k:k + window])
                earliest[p] = min(earliest.get(p, i), i)
    out = []
    for i, w in split:
        gone = set()
        for k in range(len(w) - window + 1):
            if i is not None and earliest[tuple(w[k:k + window])] < i:
                gone.update(range(k, k + window))
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("group_rows", [5000, 3])
def test_words_left_equal_a_dictionary_of_passages(spark, group_rows):
    rng = np.random.default_rng(6)  # made-up words; passages move between texts whole, cut and joined
    vocabulary = [f"w{i}" for i in range(300)]
    passages = [list(rng.choice(vocabulary, rng.integers(8, 60))) for _ in range(12)]
    docs = []
    for n in range(160):
        words = []
        for _ in range(rng.integers(0, 5)):
            p = passages[rng.integers(12)]
            a = int(rng.integers(0, 6))
            words += [*rng.choice(vocabulary, rng.integers(0, 12)), *(p[a:len(p) - int(rng.integers(0, 6))] if rng.random() < 0.6 else p)]
        docs.append((int(n * 3 - 100), (" " if n % 2 else "\n\t").join(words)))
    docs += [(900, None), (901, ""), (902, " \r\n"), (903, "a " * 500), (904, "a " * 300), (905, "b a " * 30), (906, "é " * 13), (907, "é " * 12), (908, "é  " * 13),
             (None, docs[5][1]), (909, "A " * 20), docs[7], docs[7]]
    table = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, kept string").repartition(5)
    got = repeat_trees.remove_repeated_passages(table, group_rows=group_rows).collect()
    assert sorted((tuple(r) for r in got), key=str) == expected(docs)


def test_empty_table(spark):
    assert repeat_trees.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
