"""Approximate nearest neighbours by inner product with an adaptive scan over dimensions.

Rows are dealt into lists around centroids, and a query looks only into the lists whose
centroids are nearest. Inside a list, vectors are compared a block of rotated columns at a
time. After each block a hypothesis test on the partial distance tells which rows can hardly
be among the nearest any more; only the others go on to the next block.

The largest inner product becomes the smallest distance by one extra column that brings every
row to the same length, so vectors need not be normalised.
"""

from __future__ import annotations

import itertools
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialframe.llm import vectors as V
from trialframe.session import shared_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: How sure the test must be before it gives a row up (2.1 keeps all but a few in a thousand).
DOUBT = 2.1


@dataclass
class ListIndex:
    """Centroids of the lists (rotated), the rotation, and the length that rows are brought to.

    A query looks into the nearest ``probes`` lists, and into more while these hold fewer than
    ``enough`` rows by ``counts``, the rows of each list.
    """

    centroids: np.ndarray
    rotation: np.ndarray
    length: float
    probes: int
    counts: np.ndarray | None = None
    enough: int = 0

    def rows(self, x: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.length**2 - (x * x).sum(axis=1), 0))
        return np.hstack([x, rest[:, None]]) @ self.rotation

    def queries(self, x: np.ndarray) -> np.ndarray:
        return np.hstack([x, np.zeros((len(x), 1))]) @ self.rotation

    def distances(self, x: np.ndarray) -> np.ndarray:
        return (self.centroids**2).sum(axis=1) - 2 * x @ self.centroids.T

    def probed(self, queries: np.ndarray) -> np.ndarray:
        """(queries, lists) mask of the lists that each query looks into."""
        d = self.distances(queries)
        mask = np.zeros(d.shape, bool)
        np.put_along_axis(mask, np.argpartition(d, self.probes - 1, axis=1)[:, :self.probes], True, axis=1)
        few = np.flatnonzero(mask @ self.counts < self.enough) if self.counts is not None else []
        if len(few):
            order = np.argsort(d[few], axis=1, kind="stable")
            held = self.counts[order]
            wanted = np.cumsum(held, axis=1) - held < self.enough
            more = np.zeros(wanted.shape, bool)
            np.put_along_axis(more, order, wanted, axis=1)
            mask[few] |= more
        return mask


def fit_lists(sample: np.ndarray, length: float, lists: int, probe_share: float, rounds: int = 8, seed: int = 3) -> ListIndex:
    """Centroids by k-means over a sample of rows."""
    rng = np.random.default_rng(seed)
    d = sample.shape[1] + 1
    rotation = np.linalg.qr(rng.normal(size=(d, d)))[0]
    lists = max(1, min(lists, len(sample)))
    index = ListIndex(np.zeros((0, d)), rotation, length, max(1, int(np.ceil(lists * probe_share))))
    x = index.rows(sample)
    index.centroids = x[rng.choice(len(x), lists, replace=False)].copy()
    for _ in range(rounds):
        own = np.concatenate([index.distances(p).argmin(axis=1) for p in np.array_split(x, len(x) // 4096 + 1)])
        order = np.argsort(own, kind="stable")
        filled, at = np.unique(own[order], return_index=True)
        sums = np.add.reduceat(x[order], at, axis=0)
        index.centroids[filled] = sums / np.bincount(own, minlength=lists)[filled, None]
    return index


def scan_lists(index: ListIndex, rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
               k: int, block: int = 16) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest rows of each query in the lists that it probes: (query number, row number, inner product)."""
    x, q = index.rows(rows), index.queries(queries)
    own = np.concatenate([index.distances(p).argmin(axis=1) for p in np.array_split(x, len(x) // 4096 + 1)])
    order = np.lexsort((ids, own))
    probed = index.probed(q)
    d = x.shape[1]
    lengths = (q * q).sum(axis=1) + index.length**2
    best = np.full((len(q), k), -np.inf)
    best_row = np.full((len(q), k), -1)
    edges = np.flatnonzero(np.diff(own[order], prepend=-1))
    for part in np.split(order, edges[1:]):
        for members in np.array_split(part, len(part) // 2048 + 1):
            asking = np.flatnonzero(probed[:, own[members[0]]])
            for ask in np.array_split(asking, len(asking) * len(members) // 2_000_000 + 1):
                if not len(ask):
                    continue
                bound = lengths[ask] - 2 * best[ask, -1]  # squared distance of the k-th nearest so far
                partial = np.zeros((len(ask), len(members)))
                going = np.ones(partial.shape, bool)
                done = 0
                while done < d:
                    to = min(done + block, d)
                    if going.mean() > 0.2:
                        a, b = q[ask, done:to], x[members, done:to]
                        partial += (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T
                    else:
                        i, j = np.nonzero(going)
                        partial[i, j] += ((q[ask[i], done:to] - x[members[j], done:to]) ** 2).sum(axis=1)
                    done = to
                    slack = (1 + DOUBT / np.sqrt(done)) ** 2 if done < d else 1 + 1e-9
                    going &= partial * (d / done) <= bound[:, None] * slack
                going &= query_ids[ask][:, None] != ids[members]
                i, j = np.nonzero(going)
                if not len(i):
                    continue
                # Rounded, so equal vectors tie exactly; members are in id order and the sort is stable.
                score = np.where(going, np.round((lengths[ask][:, None] - partial) / 2, 12), -np.inf)
                if score.shape[1] > k:
                    top = np.argsort(-score, axis=1, kind="stable")[:, :k]
                    score = np.take_along_axis(score, top, 1)
                else:
                    top = np.broadcast_to(np.arange(score.shape[1]), score.shape)
                both = np.hstack([best[ask], score])
                both_row = np.hstack([best_row[ask], np.where(np.isfinite(score), members[top], -1)])
                both_id = np.where(both_row >= 0, ids[both_row], np.iinfo(np.int64).max)
                pick = np.lexsort((both_id, -both), axis=1)[:, :k]
                best[ask], best_row[ask] = np.take_along_axis(both, pick, 1), np.take_along_axis(both_row, pick, 1)
    i, j = np.nonzero(best_row >= 0)
    found = best_row[i, j]
    return i, found, np.einsum("ij,ij->i", queries[i], rows[found])


def nearest_by_inner_product(rows: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = 20,
                             probe_share: float = 0.5, sample_rows: int = 20_000, shard_rows: int = 8192,
                             query_rows: int = 20_000) -> DataFrame:
    """The ``k`` nearest other rows found for each query row: query_id, rank, ``key``, score.

    Queries are the rows where ``is_query`` holds; candidates are all rows but those with the
    query's own key. Equal scores are ranked by the smaller key. Rows without a key, and vectors
    that are null, zero, of an unusual length or hold null or non-finite components take no part.

    The lists are fitted on about ``sample_rows`` rows and hold every row. Their number follows
    the square root of the table and a query looks into the nearest ``probe_share`` of them,
    which suits embeddings without clear clusters; with clusters a far smaller share will do.
    Where these lists hold fewer than ``k`` other rows, the next nearest ones are added.
    Neighbouring small lists share a shard of about ``shard_rows`` rows, and a large list is dealt
    over several by the rows' keys. Every row is sent to its shard once; a task holds one shard
    while the queries pass by it, ``query_rows`` at a time. Rows that repeat a key all take part.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    size = V.dimension(rows, vector)
    good = V.usable(rows.filter(F.col(key).isNotNull()), vector, size).select(
        F.col(key).cast("long").alias(key), F.col(vector).alias("_vector"), F.coalesce(is_query, F.lit(False)).alias("_asks"))
    norm = F.sqrt(F.aggregate("_vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    n, longest, asking = good.agg(F.count(F.lit(1)), F.max(norm), F.count_if("_asks")).first()
    if not n or not asking:
        return spark.createDataFrame([], f"query_id long, rank int, {key} long, score double")
    place = F.xxhash64(key, F.lit(7)).bitwiseAND(F.lit((1 << 53) - 1))
    sample = good.filter(place <= min(1.0, sample_rows / n) * float(1 << 53)).select(key, "_vector").toArrow()
    if not sample.num_rows:
        sample = good.limit(1).select(key, "_vector").toArrow()
    sample = V.matrix(sample.sort_by(key).column("_vector"), size)
    index = fit_lists(sample, longest, int(4 * n**0.5), probe_share)

    def assign(batches):
        for b in batches:
            own = index.distances(index.rows(V.matrix(b.column("_vector"), size))).argmin(axis=1) if b.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(own.astype(np.int32))], names=[*b.schema.names, "_list"])

    listed = good.mapInArrow(assign, f"{key} long, _vector array<{good.schema['_vector'].dataType.elementType.simpleString()}>, "
                                     "_asks boolean, _list int").checkpoint()
    # At most as many counts as there are lists. Lists are laid out one after another over shards.
    counts = np.zeros(len(index.centroids), np.int64)
    for value, count in listed.groupBy("_list").count().collect():
        counts[value] = count
    index.counts, index.enough = counts, k + 1  # a query is a row too
    blocks = np.maximum(1, -(-counts // shard_rows))
    first, shard, filled = np.zeros(len(counts), np.int64), 0, 0
    for i in np.argsort(blocks > 1, kind="stable"):
        if filled and filled + counts[i] > shard_rows:
            shard, filled = shard + 1, 0
        first[i] = shard
        shard, filled = (shard + blocks[i], 0) if blocks[i] > 1 else (shard, filled + counts[i])

    def send(batches):
        """One row per query and shard that holds a list which it probes."""
        for b in batches:
            if not b.num_rows:
                continue
            mask = index.probed(index.queries(V.matrix(b.column("_vector"), size)))
            query, probe = np.nonzero(mask)
            each = blocks[probe]
            at = np.repeat(first[probe] - (np.cumsum(each) - each), each) + np.arange(each.sum())
            pairs = np.unique(np.repeat(query, each) * np.int64(shard + 1) + at)
            query, at = pairs // (shard + 1), pairs % (shard + 1)
            yield pa.RecordBatch.from_arrays([b.column(key).take(pa.array(query)), b.column("_vector").take(pa.array(query)),
                                              pa.array(at)], names=[key, "_vector", "_shard"])

    layout = spark.createDataFrame([(i, int(f), int(b)) for i, (f, b) in enumerate(zip(first, blocks, strict=True))],
                                   "_list int, _first long, _blocks int")
    placed = (listed.join(F.broadcast(layout), "_list")  # one row per list
              .select(key, "_vector", (F.col("_first") + F.pmod(F.xxhash64(key), F.col("_blocks"))).alias("_shard"), F.lit(False).alias("_asks")))
    kind = good.schema["_vector"].dataType.elementType.simpleString()
    asked = (listed.filter("_asks").select(key, "_vector").mapInArrow(send, f"{key} long, _vector array<{kind}>, _shard long")
             .withColumn("_asks", F.lit(True)))

    def search(batches):
        """Batches are sorted by shard, with its rows ahead of its queries."""
        there, asks, shard = [], [], None

        def scan():
            held, asked = pa.Table.from_batches(there), pa.Table.from_batches(asks)
            ids, query_ids = held.column(key).to_numpy(), asked.column(key).to_numpy()
            i, j, score = scan_lists(index, V.matrix(held.column("_vector"), size), ids, V.matrix(asked.column("_vector"), size), query_ids, k)
            return pa.RecordBatch.from_arrays([pa.array(query_ids[i]), pa.array(ids[j]), pa.array(score)], names=["query_id", key, "score"])

        for b in batches:
            place = 2 * b.column("_shard").to_numpy() + b.column("_asks").to_numpy(zero_copy_only=False)
            for start, stop in itertools.pairwise([*np.flatnonzero(np.diff(place, prepend=-1)), len(place)]):
                if place[start] // 2 != shard:
                    if there and asks:
                        yield scan()
                    there, asks, shard = [], [], place[start] // 2
                (asks if place[start] % 2 else there).append(b.slice(start, stop - start))
                if there and sum(map(len, asks)) >= query_rows:
                    yield scan()
                    asks = []
        if there and asks:
            yield scan()

    near = (placed.unionByName(asked).repartition("_shard").sortWithinPartitions("_shard", "_asks")
            .mapInArrow(search, f"query_id long, {key} long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return (near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", key, "score"))
