"""Near-duplicate texts and vectors against comparisons of every pair."""

import re

import numpy as np
import pytest

from trialframe.llm import groups, lattice, ngram_join


def reachable(ids, links):
    """Smallest reachable id of each id, by repeated merging."""
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            if low[a] != m or low[b] != m:
                low[a] = low[b] = m
                changed = True
    return low


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block_rows", [2000, 20])
def test_texts_equal_comparing_every_pair(spark, block_rows):
    rng = np.random.default_rng(3)  # made-up words, copied with edits of every strength
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        base = rng.choice(vocabulary, rng.integers(4, 120)).tolist()
        for _ in range(rng.integers(1, 14)):
            copy = list(base)
            for _ in range(rng.integers(0, 5)):
                copy[rng.integers(len(copy))] = str(rng.choice(vocabulary))
            texts.append(" ".join(copy))
    texts += [None, "", " \t ", "one", "ONE", "one two", "É a", "é a", "a b c d e f", "A b C d e f\n", "x " * 5000, "x " * 4000]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in ngram_join.link_similar_texts(
        spark.createDataFrame(rows + rows[:3], "doc_id long, text string, component_id string"), block_rows=block_rows).collect()}
    sets = [shingles(t) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i)
             if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    low = reachable(range(len(texts)), links)
    assert {i: r.component_id for i, r in got.items()} == low
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in enumerate(sets)}


@pytest.mark.parametrize("block_rows", [4096, 16])
def test_vectors_equal_comparing_every_pair(spark, block_rows):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 24))
    x = np.concatenate([base, base[rng.integers(0, 12, 150)] + 0.12 * rng.normal(size=(150, 24)), base[:5] * 3])
    rows = [(i, v.tolist(), True) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [1.0, 2.0], [float("inf")] + [0.0] * 23]
    rows += [(1000 + i, v, None) for i, v in enumerate(odd)]
    table = spark.createDataFrame([*rows, rows[0]], "vec_id long, embedding array<double>, kept boolean")
    got = {r.vec_id: r for r in lattice.link_near_duplicates(table, block_rows=block_rows).collect()}
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = u @ u.T >= 0.95
    np.fill_diagonal(near, False)
    low = reachable(range(len(x)), list(zip(*np.nonzero(near), strict=True)))
    assert len(got) == len(rows)
    assert all(got[i].n_links == near[i].sum() and got[i].component_id == low[i] and got[i].kept == (low[i] == i) for i in low)
    assert all(got[1000 + i].n_links == 0 and got[1000 + i].kept for i in range(len(odd)))


def test_equal_vectors_are_compared_once(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(60, 16))
    x[30:40] = x[20:30] + 0.02 * rng.normal(size=(10, 16))
    owner = np.concatenate([np.arange(60), np.full(3000, 20), np.full(40, 31)])  # most rows repeat one vector
    ids = rng.permutation(len(owner))
    table = spark.createDataFrame([(int(i), x[o].tolist()) for i, o in zip(ids, owner, strict=True)], "vec_id long, embedding array<double>")
    distinct = lattice.with_first_equal(table, "vec_id", "embedding")
    assert distinct.filter("vec_id = _first").count() == 60  # what goes on to be compared
    assert {r._copies for r in distinct.collect()} == {1, 41, 3001}
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = u @ u.T >= 0.95
    copies = np.bincount(owner)
    links = near @ copies - 1
    first = np.array([ids[owner == o].min() for o in range(60)])
    low = reachable(first.tolist(), [(first[a], first[b]) for a, b in zip(*np.nonzero(near), strict=True)])
    got = {r.vec_id: (r.n_links, r.component_id) for r in lattice.link_near_duplicates(table).collect()}
    assert got == {i: (links[o], low[first[o]]) for i, o in zip(ids, owner, strict=True)}


def test_lattice_decoding_finds_the_nearest_point():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 8)) * 2
    home = lattice.nearest_lattice_point(x)
    doubled = np.rint(2 * home).astype(int)
    assert (np.abs(2 * home - doubled) < 1e-12).all() and ((doubled.sum(axis=1) % 4) == 0).all()
    other = ((x[:, None] - home[:, None] - lattice._NEAR) ** 2).sum(axis=2).min(axis=1)
    assert (((x - home) ** 2).sum(axis=1) <= other + 1e-9).all()


def test_components_of_a_long_chain(spark):
    links = [(i + 1, i) for i in range(300)] + [(500, 502), (502, 501)]
    got = {r.member: r.component for r in groups.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(301)} | {500: 500, 501: 500, 502: 500}


def test_empty_tables(spark):
    assert ngram_join.link_similar_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert lattice.link_near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
