"""Continuous recordings to epochs: sample cleaning, channel alignment, event windows, RMS and artifacts.

Layout: samples are long rows ``(recording_id, channel, idx, value)``. They are shuffled in packed blocks
of one recording and index range, so collapsing re-sent copies and aligning channels happen where
a whole block lies, and a long recording spreads over many blocks instead of one task.

Cutting epochs is an interval join: each event window ``[c - before, c + after)`` is exploded
to the fixed-width index buckets it touches, and packed samples carry ``idx div bucket``; the equi-join on
``(recording_id, bucket)`` never compares a sample with an event of another bucket. The packed samples
of a window are then shuffled once, by presentation.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from trialframe.operators import sample_blocks as SB

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHANNELS = ("PFC", "HPC", "REF")
PRESENTATION_KEY = ["recording_id", "cue", "event"]
EPOCH_KEY = PRESENTATION_KEY + ["channel"]


# ---------------------------------------------------------------------------------------------
# Samples


def sample_keys_status(raw: DataFrame, block: int = SB.BLOCK) -> DataFrame:
    """One row per (recording_id, channel, idx): copies, those with a value, the value and whether copies disagree."""
    def collapse(at, channels):
        for channel, p in channels.items():
            idx = pa.array(p.idx, mask=np.full(len(p.idx), at is None))
            yield [pa.repeat(pa.scalar(channel, pa.string()), len(p.idx)), idx, pa.array(p.copies), pa.array(p.n_values),
                   pa.array(p.value, mask=p.n_values == 0), pa.array(p.disagree)]
    columns = [StructField("channel", StringType()), *[StructField(c, LongType()) for c in ("idx", "_copies", "_nv")],
               StructField("value", DoubleType()), StructField("_disagree", BooleanType())]
    return SB.map_blocks(SB.pack_samples(raw, SB.index_block(block)), collapse, columns)


def clean_samples(raw: DataFrame, block: int = 1 << 20) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): one row per key whose copies agree; keys whose copies disagree.

    A task holds whole index blocks of a recording, so a writer leaves few files even for a very long
    recording, and no recording lands in one task.
    """
    s = sample_keys_status(raw, block)
    clean = s.filter(~F.col("_disagree")).select("recording_id", "channel", "idx", "value")
    quarantine = s.filter(F.col("_disagree")).select("recording_id", "channel", "idx", F.col("_copies").alias("copies"))
    return clean, quarantine


def write_samples(clean: DataFrame, path: str) -> None:
    """Write a clean sample table partitioned by recording, sorted by channel and idx within files.

    Sorted files let later range filters on idx skip row groups by their min/max statistics.
    A rerun replaces the table.
    """
    (clean.sortWithinPartitions("recording_id", "channel", "idx")
     .write.mode("overwrite").partitionBy("recording_id").parquet(path))


def aligned_channels(raw: DataFrame, channels=CHANNELS) -> DataFrame:
    """One row per (recording_id, idx) of the ``channels`` with ``<ch>`` values and ``has_<ch>`` flags.

    Re-sent copies collapse; a key whose copies disagree counts as absent for its channel.
    """
    def align(at, found):
        idx = np.unique(np.concatenate([p.idx for p in found.values()]))
        out = [pa.array(idx, mask=np.full(len(idx), at is None))]
        for ch in channels:
            value, known, has = np.zeros(len(idx)), np.zeros(len(idx), bool), np.zeros(len(idx), bool)
            if ch in found:
                p = found[ch][~found[ch].disagree]
                place = np.searchsorted(idx, p.idx)
                value[place], known[place], has[place] = p.value, p.n_values > 0, True
            out += [pa.array(value, mask=~known), pa.array(has)]
        yield out
    columns = [StructField("idx", LongType())]
    for ch in channels:
        columns += [StructField(ch.lower(), DoubleType()), StructField(f"has_{ch.lower()}", BooleanType())]
    return SB.map_blocks(SB.pack_samples(raw.filter(F.col("channel").isin(*channels)), SB.index_block()), align, columns)


def rereference(raw: DataFrame, ref: str = "REF", targets=("PFC", "HPC")) -> DataFrame:
    """Each target channel minus the reference at the same position, where both have a row.

    value is null when either value is null. Columns: recording_id, channel, idx, value.
    """
    chans = tuple(targets) + (ref,)
    a = aligned_channels(raw, channels=chans)
    r = ref.lower()
    items = [F.struct(F.lit(t).alias("channel"), (F.col(t.lower()) - F.col(r)).alias("value"),
                      (F.col(f"has_{t.lower()}") & F.col(f"has_{r}")).alias("_keep")) for t in targets]
    out = a.select("recording_id", "idx", F.inline(F.array(*items)))
    return out.filter("_keep").select("recording_id", "channel", "idx", "value")


# ---------------------------------------------------------------------------------------------
# Events


def clean_cue(col: str = "cue") -> Column:
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def presentations(cue_events: DataFrame, recordings: DataFrame, cues=("coke", "saline")) -> DataFrame:
    """One timed cue presentation per (recording_id, cue, event).

    cue is trimmed and lower-cased and only the listed cues are kept; exact repeated lines
    count once. The line with the largest seq supplies ts_s (even a null one); first_seq is
    the smallest seq; n_lines counts distinct seq values; center_idx = round-half-even(ts_s * fs).
    """
    # Repeated lines change none of these aggregates, so no separate de-duplication pass.
    ev = (cue_events.select("recording_id", clean_cue().alias("cue"), "event", "seq", "ts_s")
          .filter(F.col("cue").isin(*cues)))
    g = ev.groupBy(*PRESENTATION_KEY).agg(
        F.min("seq").alias("first_seq"),
        F.max_by(F.struct(F.col("ts_s")), F.col("seq")).alias("_last"),
        F.size(F.collect_set("seq")).alias("n_lines"))
    fs = recordings.select("recording_id", "fs_hz")
    out = g.join(fs, "recording_id", "left")
    center = F.bround(F.col("_last.ts_s") * F.col("fs_hz")).cast("long")
    return out.select(*PRESENTATION_KEY, F.col("first_seq").cast("bigint").alias("first_seq"),
                      F.col("_last.ts_s").alias("ts_s"), center.alias("center_idx"),
                      F.col("n_lines").cast("bigint").alias("n_lines"))


# ---------------------------------------------------------------------------------------------
# Epochs


def epoch_windows(pres: DataFrame, before: int, length: int, bucket: int) -> DataFrame:
    """Timed presentations with their window start and one row per index bucket the window touches."""
    t = pres.filter(F.col("center_idx").isNotNull()).withColumn("_start", F.col("center_idx") - before)
    first = F.floor(F.col("_start") / bucket).cast("long")
    last = F.floor((F.col("_start") + (length - 1)) / bucket).cast("long")
    return t.select(*PRESENTATION_KEY, "_start", F.explode(F.sequence(first, last)).alias("_block"))


def packed_epochs(raw: DataFrame, pres: DataFrame, before: int = 2000, length: int = 4000,
                  ref: str = "REF", targets=("PFC", "HPC"), bucket: int = 500) -> DataFrame:
    """Re-referenced epochs of every full presentation: one row per presentation and channel with its ``samples``.

    A presentation is full when every position of its window has a value in all channels
    (targets and reference); short ones produce no rows. Columns: recording_id, cue, event,
    channel, _start (position of the first sample), samples.
    """
    chans = tuple(targets) + (ref,)
    win = epoch_windows(pres, before, length, bucket)
    samples = SB.pack_samples(raw.filter(F.col("channel").isin(*chans)), SB.index_block(bucket))
    # The work per byte is high (windows, FFTs), so the partition count is pinned to the session's
    # shuffle parallelism rather than coalesced by size.
    n_parts = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*PRESENTATION_KEY, "_start"]
    dealt = (samples.join(win, ["recording_id", "_block"])
             .select(*keys, "channel", *SB.PACKED).repartition(n_parts, *PRESENTATION_KEY).sortWithinPartitions(*keys, "channel"))
    schema = StructType([*dealt.schema.fields[:3], StructField("channel", StringType()), StructField("_start", LongType()),
                         StructField("samples", ArrayType(DoubleType()))])
    types = [f.dataType for f in schema.fields[:3]]

    def cut(batches):
        for key, found in SB.whole_blocks(batches, len(keys)):
            start, signal = key[-1], {}
            for ch, p in found.items():
                inside = (p.idx >= start) & (p.idx < start + length) & ~p.disagree & (p.n_values > 0) & ~np.isnan(p.value)
                if inside.sum() == length:
                    signal[ch] = p.value[inside]
            if len(signal) == len(chans):
                rows = [pa.repeat(pa.scalar(k, to_arrow_type(t)), len(targets)) for k, t in zip(key, types)]
                samples = pa.ListArray.from_arrays(pa.array(np.arange(len(targets) + 1, dtype=np.int32) * length),
                                                   pa.array(np.concatenate([signal[t] - signal[ref] for t in targets])))
                yield pa.RecordBatch.from_arrays([*rows, pa.array(targets), pa.repeat(start, len(targets)), samples], names=schema.names)
    return dealt.mapInArrow(cut, schema)


def extract_epochs(raw: DataFrame, pres: DataFrame, before: int = 2000, length: int = 4000,
                   ref: str = "REF", targets=("PFC", "HPC")) -> DataFrame:
    """The epochs of :func:`packed_epochs` as one row per presentation, channel and offset.

    Columns: recording_id, cue, event, channel, offset, idx, value.
    """
    packed = packed_epochs(raw, pres, before, length, ref, targets)
    return packed.select(*EPOCH_KEY, "_start", F.posexplode("samples").alias("offset", "value")).select(
        *EPOCH_KEY, "offset", (F.col("_start") + F.col("offset")).alias("idx"), "value")


# ---------------------------------------------------------------------------------------------
# Sliding RMS and artifacts


def sliding_rms(epochs: DataFrame, size: int = 500, key: list[str] = EPOCH_KEY, full_only: bool = False) -> DataFrame:
    """Forward RMS over offsets [k, k + size - 1] clipped to the epoch; tail windows shrink.

    Computed from running sums of squares (a difference of two prefix sums), so each
    window costs O(1) instead of O(size). With ``full_only`` the shrinking tail is dropped.
    """
    w = Window.partitionBy(*key).orderBy("offset")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*key)
    sq = F.col("value") * F.col("value")
    e = (epochs.withColumn("_sq", sq)
         .withColumn("_cum", F.sum("_sq").over(run))
         .withColumn("_tot", F.sum("_sq").over(whole))
         .withColumn("_len", F.count(F.lit(1)).over(whole)))
    ahead = F.coalesce(F.lead("_cum", size - 1).over(w), F.col("_tot"))
    total = F.greatest(ahead - F.col("_cum") + F.col("_sq"), F.lit(0.0))
    n = F.least(F.lit(size), F.col("_len") - F.col("offset"))
    out = e.select(*key, "offset", F.sqrt(total / n).alias("rms"), (F.col("_len") - F.col("offset")).alias("_left"))
    if full_only:
        out = out.filter(F.col("_left") >= size)
    return out.drop("_left")


def flag_artifacts(rms: DataFrame, k: float = 1.8, key: list[str] = EPOCH_KEY) -> DataFrame:
    """Per epoch channel: median RMS, threshold k x median, and the offsets strictly above it.

    The median is a window over the epoch channel, so rows already clustered by epoch are
    neither shuffled nor joined again.
    """
    med = F.median("rms").over(Window.partitionBy(*key))
    j = rms.withColumn("median_rms", med)
    above = F.col("rms") > F.lit(k) * F.col("median_rms")
    out = j.groupBy(*key).agg(F.first("median_rms").alias("median_rms"),
                              F.count_if(above).cast("bigint").alias("n_flagged"),
                              F.min(F.when(above, F.col("offset"))).alias("first_flagged"),
                              F.max(F.when(above, F.col("offset"))).alias("last_flagged"))
    return out.select(*key, "median_rms", (F.lit(k) * F.col("median_rms")).alias("threshold"), "n_flagged",
                      F.col("first_flagged").cast("int"), F.col("last_flagged").cast("int"))


def packed_artifacts(epochs: DataFrame, size: int = 500, k: float = 1.8) -> DataFrame:
    """:func:`flag_artifacts` of the :func:`sliding_rms` of packed epochs, without a row per sample."""
    def flags(batches):
        for batch in batches:
            found = []
            for samples in batch.column("samples"):
                squares = np.square(samples.values.to_numpy())
                so_far, n = np.cumsum(squares), len(squares)
                ahead = np.append(so_far[size - 1:], np.full(min(size - 1, n), so_far[-1]))[:n]
                rms = np.sqrt(np.maximum(ahead - so_far + squares, 0.0) / np.minimum(size, n - np.arange(n)))
                median = float(np.median(rms))
                above = np.flatnonzero(rms > k * median)
                found.append((median, k * median, len(above), *((int(above[0]), int(above[-1])) if len(above) else (None, None))))
            types = (pa.float64(), pa.float64(), pa.int64(), pa.int32(), pa.int32())
            columns = [pa.array(c, t) for c, t in zip(zip(*found), types)] if found else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names=schema.names)
    rows = epochs.select(*EPOCH_KEY, "samples")
    schema = StructType([*rows.schema.fields[:-1], StructField("median_rms", DoubleType()), StructField("threshold", DoubleType()),
                         StructField("n_flagged", LongType()), StructField("first_flagged", IntegerType()), StructField("last_flagged", IntegerType())])
    return rows.mapInArrow(flags, schema)


def trial_status(pres: DataFrame, epochs: DataFrame, flags: DataFrame) -> DataFrame:
    """'short' (no epoch), 'artifact' (a flagged channel) or 'kept' for every timed presentation."""
    have = epochs.select(*PRESENTATION_KEY).distinct().withColumn("_has", F.lit(True))
    bad = (flags.groupBy(*PRESENTATION_KEY).agg(F.max(F.col("n_flagged") > 0).alias("_bad")))
    t = pres.filter(F.col("center_idx").isNotNull()).select(*PRESENTATION_KEY, "center_idx")
    j = t.join(have, PRESENTATION_KEY, "left").join(bad, PRESENTATION_KEY, "left")
    status = (F.when(F.col("_has").isNull(), "short").when(F.coalesce(F.col("_bad"), F.lit(False)), "artifact")
              .otherwise("kept"))
    return j.select(*PRESENTATION_KEY, "center_idx", status.alias("status"))


def number_trials(kept: DataFrame, by: list[str], order: str, name: str = "trial") -> DataFrame:
    """Number rows from 0 within each group in ascending ``order``."""
    w = Window.partitionBy(*by).orderBy(order, *PRESENTATION_KEY)
    return kept.withColumn(name, (F.row_number().over(w) - 1).cast("int"))
