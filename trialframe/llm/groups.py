"""Groups of rows in workers: whole groups from a sorted stream, large groups in pairs of blocks, and components."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.session import shared_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup a stream sorted by ``key`` (a long) so that no group is cut: (rows, edges of the groups)."""
    waiting: list[pa.RecordBatch] = []

    def out(parts: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(parts).combine_chunks()
        keys = table.column(key).to_numpy()
        return table, np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))  # where the last group of this batch begins
        if waiting and (cut or waiting[-1].column(key)[0].as_py() != keys[0]):
            first = int(np.searchsorted(keys, waiting[-1].column(key)[-1].as_py(), "right"))
            yield out([*waiting, batch.slice(0, min(first, cut))] if min(first, cut) else waiting)
            if cut > min(first, cut):
                yield out([batch.slice(min(first, cut), cut - min(first, cut))])
            waiting = [batch.slice(cut)]
        elif cut:
            yield out([batch.slice(0, cut)])
            waiting = [batch.slice(cut)]
        else:
            waiting.append(batch)
    if waiting:
        yield out(waiting)


def deal_groups(rows: DataFrame, group: str, member: str, limit: int) -> DataFrame:
    """Drop groups of one and cut groups of over ``limit`` rows into blocks, so that each pair of blocks meets once.

    Adds ``_meet``, a hash of the group and the pair of blocks, and ``_block``, the row's own
    block. A row of a small group appears once; one of a group with b blocks appears b times.
    """
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    blocks = F.ceil(F.col("_n") / limit).cast("int")
    dealt = rows.join(sizes, group).withColumn("_block", F.pmod(F.xxhash64(member, F.lit(5)), blocks).cast("int"))
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    pair = F.xxhash64(group, F.least("_block", "_other"), F.greatest("_block", "_other"))
    return dealt.withColumn("_other", other).withColumn("_meet", pair).drop("_n", "_other")


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest reachable member of every linked member: (member, component).

    Links are rewritten as stars around ever smaller members until nothing changes: first every
    member is linked with the smallest of its larger neighbours' group, then of its smaller
    ones. The number of rounds grows with the logarithm of the longest chain. Each round is
    checkpointed in the shared folder, so a lost executor does not start the rounds anew, and
    only a count and a checksum reach the driver.
    """
    shared_dir(links.sparkSession)
    edges = links.select(F.greatest(a, b).alias("x"), F.least(a, b).alias("y")).filter("x != y").distinct().checkpoint()
    before = None
    while True:
        # Large star: every larger neighbour of a member joins the smallest of its neighbourhood.
        both = edges.union(edges.select(F.col("y").alias("x"), F.col("x").alias("y")))
        low = both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("low"))
        large = (both.join(low, "x").filter("y > x").select(F.col("y").alias("x"), F.col("low").alias("y"))).distinct()
        # Small star: a member and its smaller neighbours join the smallest of them.
        low = large.groupBy("x").agg(F.min("y").alias("low"))
        small = large.join(low, "x")
        edges = (small.filter("y != low").select(F.col("y").alias("x"), F.col("low").alias("y"))
                 .union(low.select("x", F.col("low").alias("y"))).distinct().checkpoint())
        state = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(x, y))"), F.sum("y")).first()
        if state == before:
            break
        before = state
    lowest = edges.select(F.col("y").alias("member")).distinct().withColumn("component", F.col("member"))
    return edges.select(F.col("x").alias("member"), F.col("y").alias("component")).union(lowest)
