"""Samples that travel in packed blocks: stretches of one channel as a few rows, not a row per sample.

Tasks pack the samples of each recording, channel and index block as they read them, Spark deals out the
packed rows by block, and tasks unpack whole blocks again. That takes a small part of the
bytes and memory of a grouped aggregate over single samples. Samples may arrive in any order, repeatedly and
with nulls; those that arrive in order pack best.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, StructField, StructType

# Blocks are packed and read in Python workers, which need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Samples that are packed together, about 50 bytes each.
PACK_ROWS = 500_000
#: Positions per block where a job needs no particular ones.
BLOCK = 1 << 16
PACKED = ("_idx", "_value", "_known")


def pack_samples(samples: DataFrame, block: Column) -> DataFrame:
    """recording_id, channel, ``_block`` and the samples there as bytes; a block may get several rows."""
    def pack(batches):
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.num_rows
            if size >= PACK_ROWS:
                yield packed(pa.Table.from_batches(waiting))
                waiting, size = [], 0
        if size:
            yield packed(pa.Table.from_batches(waiting))
    rows = samples.select("recording_id", "channel", block.cast("long").alias("_block"), F.col("idx").cast("long").alias("idx"),
                          F.col("value").cast("double").alias("value"))
    return rows.mapInArrow(pack, StructType([*rows.schema.fields[:3], *[StructField(c, BinaryType()) for c in PACKED]]))


def packed(table: pa.Table) -> pa.RecordBatch:
    table, code = table.combine_chunks(), np.zeros(table.num_rows, np.int64)
    for name in ("recording_id", "channel", "_block"):
        found = table.column(name).combine_chunks().dictionary_encode(null_encoding="encode")
        code = code * len(found.dictionary) + found.indices.to_numpy()
    if np.count_nonzero(np.diff(code)) > len(code) // 8:  # channels or blocks take turns
        order = np.argsort(code, kind="stable")
        table, code = table.take(pa.array(order)), code[order]
    first = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]]))
    edges = np.append(first, len(code))
    idx = table.column("idx").fill_null(0).to_numpy()
    steps = np.diff(idx, prepend=0)  # steps of one compress to almost nothing
    steps[first] = idx[first]
    values = table.column("value").combine_chunks()
    parts = [steps, values.fill_null(0.0).to_numpy(zero_copy_only=False), values.is_valid().to_numpy(zero_copy_only=False).astype(np.int8)]
    columns = [pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer((edges * p.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(p))])
               for p in parts]
    keys = [table.column(c).take(pa.array(first)).combine_chunks() for c in ("recording_id", "channel", "_block")]
    return pa.RecordBatch.from_arrays([*keys, *columns], names=["recording_id", "channel", "_block", *PACKED])


@dataclass
class Positions:
    """Distinct positions of one channel in ascending order, each with what its copies say."""
    idx: np.ndarray
    copies: np.ndarray
    n_values: np.ndarray  # copies that are not null
    value: np.ndarray     # the largest one; without meaning where all are null
    disagree: np.ndarray

    def __getitem__(self, of) -> Positions:
        return Positions(self.idx[of], self.copies[of], self.n_values[of], self.value[of], self.disagree[of])


def positions(parts: list[tuple[bytes, bytes, bytes]]) -> Positions:
    """Packed rows of one channel with copies of a sample collapsed; NaN equals itself and exceeds all numbers."""
    idx = np.concatenate([np.cumsum(np.frombuffer(a, np.int64)) for a, _, _ in parts])
    value = np.concatenate([np.frombuffer(b) for _, b, _ in parts])
    known = np.concatenate([np.frombuffer(c, np.int8) for _, _, c in parts]).astype(np.int64)
    if len(idx) > 1 and not (idx[1:] > idx[:-1]).all():
        order = np.argsort(idx, kind="stable")
        idx, value, known = idx[order], value[order], known[order]
    first = np.flatnonzero(np.concatenate([[True], idx[1:] != idx[:-1]]))
    if len(first) == len(idx):
        return Positions(idx, np.ones(len(idx), np.int64), known, value, np.zeros(len(idx), bool))
    copies, n_values = np.diff(np.append(first, len(idx))), np.add.reduceat(known, first)
    high = np.maximum.reduceat(np.where(known, value, -np.inf), first)
    low = np.fmin.reduceat(np.where(known, value, np.nan), first)
    differ = (low != high) & ~(np.isnan(low) & np.isnan(high)) & (n_values > 0)
    return Positions(idx[first], copies, n_values, high, differ | ((n_values > 0) & (n_values < copies)))


def whole_blocks(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[tuple[tuple, dict[str, Positions]]]:
    """(key, positions of each channel) from packed rows sorted by their first ``n_keys`` columns; the channel comes next."""
    current, held = None, {}
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if row[:n_keys] != current:
                if held:
                    yield current, {c: positions(parts) for c, parts in held.items()}
                current, held = row[:n_keys], {}
            held.setdefault(row[n_keys], []).append(row[n_keys + 1:])
    if held:
        yield current, {c: positions(parts) for c, parts in held.items()}


def index_block(width: int = BLOCK) -> Column:
    """Blocks of ``width`` positions; without a position, none."""
    return F.floor(F.col("idx") / F.lit(width))


def map_blocks(packed: DataFrame, judge, columns: list[StructField]) -> DataFrame:
    """Rows that ``judge(block, {channel: positions})`` makes of each recording and block: recording_id and ``columns``.

    ``judge`` yields lists of Arrow arrays. All copies of a sample must lie in the same block.
    """
    key = packed.schema["recording_id"]
    id_type, names = to_arrow_type(key.dataType), ["recording_id", *[c.name for c in columns]]

    def run(batches):
        for (recording, at), channels in whole_blocks(batches, 2):
            for arrays in judge(at, channels):
                for start in range(0, len(arrays[0]), BLOCK):
                    part = [a.slice(start, BLOCK) for a in arrays]
                    ids = pa.repeat(pa.scalar(recording, id_type), len(part[0]))
                    yield pa.RecordBatch.from_arrays([ids, *part], names=names)
    # Packed rows are small for the samples they hold, so the partition count is not left to their size.
    n_parts = int(packed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (packed.repartition(n_parts, "recording_id", "_block").sortWithinPartitions("recording_id", "_block", "channel")
            .select("recording_id", "_block", "channel", *PACKED).mapInArrow(run, StructType([key, *columns])))
