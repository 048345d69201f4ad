"""Near-duplicate embeddings by lattice hashing.

Each table projects the unit vectors on eight random directions and rounds the result to the
nearest point of the E8 lattice, the densest packing in eight dimensions. A vector also enters
the neighbouring cells that it lies closest to. Vectors that share a cell of any table are
compared by exact cosine.
"""

from __future__ import annotations

import itertools
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.llm import groups
from trialframe.llm import textbytes as tb
from trialframe.llm import vectors as V
from trialframe.llm.small_side import attach_by_key
from trialframe.session import shared_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8: two entries of +-1, or eight of +-1/2 with an even number of minus signs."""
    out = []
    for i, j in itertools.combinations(range(8), 2):
        for a, b in itertools.product((1, -1), repeat=2):
            out.append(np.zeros(8))
            out[-1][[i, j]] = a, b
    out += [np.array(s) for s in itertools.product((0.5, -0.5), repeat=8) if np.prod(s) > 0]
    return np.array(out)


_NEAR = _neighbours()


def _even_integers(x: np.ndarray) -> np.ndarray:
    """Nearest integer points whose entries have an even sum."""
    point = np.rint(x)
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    off = (x - point)[odd]
    worst = np.abs(off).argmax(axis=1)
    point[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
    return point


def nearest_lattice_point(x: np.ndarray) -> np.ndarray:
    """Decode to E8: the nearer one of the two nearest points with whole and with half entries."""
    whole, half = _even_integers(x), _even_integers(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def lattice_cells(x: np.ndarray, directions: np.ndarray, scale: float, probes: int) -> np.ndarray:
    """(vectors, 1 + probes) hashes of each vector's own cell and of its nearest neighbouring cells."""
    y = x @ directions * scale
    home = nearest_lattice_point(y)
    closest = np.argsort(-((y - home) @ _NEAR.T), axis=1, kind="stable")[:, :probes]
    points = np.concatenate([home[:, None], home[:, None] + _NEAR[closest]], axis=1)
    h = np.zeros(points.shape[:2], np.uint64)
    for k in range(8):
        h = tb.mix(h + (2 * points[:, :, k]).astype(np.int64).astype(np.uint64) + np.uint64(0x9E3779B9))
    return h


def _tables(size: int, threshold: float, scale: float, probes: int, miss: float, seed: int) -> list[np.ndarray]:
    """Projections of as many tables as keep the chance to miss a pair at the threshold below ``miss``.

    The chance that one table joins such a pair is measured on 2,000 simulated pairs.
    """
    rng = np.random.default_rng(seed)
    draw = lambda: np.linalg.qr(rng.normal(size=(max(size, 8), 8)))[0][:size]
    a = rng.normal(size=(2000, size))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    side = rng.normal(size=a.shape)
    side -= (side * a).sum(axis=1, keepdims=True) * a
    side /= np.maximum(np.linalg.norm(side, axis=1, keepdims=True), 1e-12)
    b = threshold * a + np.sqrt(1 - threshold**2) * side
    p = draw()
    x, y = lattice_cells(a, p, scale, probes), lattice_cells(b, p, scale, probes)
    found = min(0.999, max(0.01, (x[:, :, None] == y[:, None]).any(axis=(1, 2)).mean()))
    return [draw() for _ in range(max(2, int(np.ceil(np.log(miss) / np.log(1 - found)))))]


def _unit(column, size: int) -> np.ndarray:
    x = V.matrix(column, size)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _pairs_of(x: np.ndarray, block: np.ndarray):
    """Row ranges to compare: all against all within one block, or one block against the other."""
    first = block == block[0]
    a = np.flatnonzero(first)
    b = a if first.all() else np.flatnonzero(~first)
    for part in np.array_split(a, len(a) * len(b) // 2_000_000 + 1):
        yield part, b, x[part] @ x[b].T


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Replace links among ``n`` members by one link from each linked member to the first of its component."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    members = np.flatnonzero(label != np.arange(n))
    return label[members], members


def with_first_equal(good: DataFrame, key: str, vector: str) -> DataFrame:
    """Adds ``_first``, the smallest key whose vector is the same, and ``_copies``, the number of keys that share it.

    ``good`` holds one row per key. Vectors are told apart by two 64-bit hashes, so copies are counted before
    the shuffle and a vector that a third of all rows repeat is one row in it.
    """
    marked = good.withColumn("_same", F.struct(F.xxhash64(vector), F.xxhash64(F.lit(7), vector)))
    held = marked.groupBy("_same").agg(F.min(key).alias("_low"), F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    shared = held.select("_same", F.array("_low", "_n").alias("_held"))
    return (attach_by_key(marked, shared, "_same", "_held", spread_by=key)
            .select(key, vector, F.coalesce(F.col("_held")[0], key).alias("_first"), F.coalesce(F.col("_held")[1], F.lit(1)).alias("_copies")))


def link_near_duplicates(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.95,
                         probes: int = 4, scale: float | None = None, miss: float = 1e-3, block_rows: int = 4096,
                         seed: int = 21) -> DataFrame:
    """Group vectors linked by a cosine of at least ``threshold``: one row per key.

    Output: ``key``, ``n_links`` (other vectors linked directly), ``component_id`` (smallest key
    reachable by links) and ``kept`` (whether that is its own). Vectors that are null, zero, of
    an unusual length or hold null or non-finite components link with nothing. Of rows that
    repeat a key one is used; rows without a key are left out.

    Equal vectors are compared once, as one row that counts for all of them. Cells get finer with the eighth root of the table and the number of tables follows, so that
    a pair at the threshold is missed with a chance of at most ``miss``. A cell or component of
    over ``block_rows`` vectors is compared in pairs of blocks by separate tasks, and a task
    returns a forest of links or counts, never all pairs. All links within the found components
    are counted, also those between vectors that shared no cell.
    """
    shared_dir(rows.sparkSession)
    keyed = rows.filter(F.col(key).isNotNull())
    keys = keyed.select(F.col(key).cast("long").alias(key)).distinct()
    size = V.dimension(rows, vector)
    good = (V.usable(keyed, vector, size).groupBy(F.col(key).cast("long").alias(key)).agg(F.min(vector).alias("_vector")))
    kind = good.schema["_vector"].dataType.elementType.simpleString()
    members = with_first_equal(good.checkpoint(), key, "_vector").checkpoint()
    good = members.filter(F.col(key) == F.col("_first")).select(key, "_vector", "_copies")
    n = good.count()
    scale = scale or 5.0 * max(1.0, n / 50_000) ** 0.125
    tables = _tables(max(size, 1), threshold, scale, probes, miss, seed)

    def cells(batches):
        for b in batches:
            if not b.num_rows:
                continue
            x = _unit(b.column("_vector"), size)
            found = np.concatenate([tb.mix(lattice_cells(x, p, scale, probes) + np.uint64(t)) for t, p in enumerate(tables)], axis=1)
            ids = np.repeat(b.column(key).to_numpy(), found.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(found.reshape(-1).view(np.int64))], names=[key, "_cell"])

    def gathered(members: DataFrame, group: str) -> DataFrame:
        dealt = groups.deal_groups(members, group, key, block_rows).select(key, "_meet", "_block")
        return dealt.join(good, key).repartition("_meet").sortWithinPartitions("_meet")

    def link(batches):
        for table, edges in groups.whole_groups(batches, "_meet"):
            x, ids = _unit(table.column("_vector"), size), table.column(key).to_numpy()
            block = table.column("_block").to_numpy()
            found = []
            for start, stop in zip(edges[:-1], edges[1:], strict=True):
                for a, b, cosine in _pairs_of(x[start:stop], block[start:stop]):
                    i, j = np.nonzero(cosine >= threshold)
                    i, j = a[i], b[j]
                    if (i != j).any():
                        top, member = _forest(i[i != j], j[i != j], stop - start)
                        found.append((ids[start + top], ids[start + member]))
            if found:
                pairs = np.unique(np.stack([np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])]), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    def count(batches):
        for table, edges in groups.whole_groups(batches, "_meet"):
            x, ids = _unit(table.column("_vector"), size), table.column(key).to_numpy()
            block, number, copies = table.column("_block").to_numpy(), np.zeros(len(ids), np.int64), table.column("_copies").to_numpy()
            for start, stop in zip(edges[:-1], edges[1:], strict=True):
                same, weight = (block[start:stop] == block[start]).all(), copies[start:stop]
                for a, b, cosine in _pairs_of(x[start:stop], block[start:stop]):
                    near = cosine >= threshold
                    if same:
                        near[np.arange(len(a)), a] = False
                    number[start + a] += near @ weight[b]
                    if not same:
                        number[start + b] += weight[a] @ near
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(number)], names=[key, "_count"])

    links = gathered(good.mapInArrow(cells, f"{key} long, _cell long"), "_cell").mapInArrow(link, "a long, b long")
    found = groups.components(links).select(F.col("member").alias(key), F.col("component").alias("component_id")).checkpoint()
    numbers = (gathered(found, "component_id").mapInArrow(count, f"{key} long, _count long")
               .groupBy(key).agg(F.sum("_count").alias("n_links")))
    # One array per linked vector; its copies may be a third of all rows.
    outcome = found.join(numbers, key, "left").select(F.col(key).alias("_first"), F.array("component_id", F.coalesce("n_links", F.lit(0))).alias("_found"))
    told = (attach_by_key(members.select(key, "_first", "_copies"), outcome, "_first", "_found", spread_by=key)
            .select(key, F.coalesce(F.col("_found")[0], "_first").alias("component_id"),
                    (F.coalesce(F.col("_found")[1], F.lit(0)) + F.col("_copies") - 1).alias("n_links")))
    return (keys.join(told, key, "left")
            .select(key, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", key).alias("component_id"),
                    (F.coalesce("component_id", key) == F.col(key)).alias("kept")))
