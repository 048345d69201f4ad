"""Sample and review tables maintained by idempotent merges.

A batch merge appends only keys the target does not hold yet (compared within the index blocks
that the batch touches), then records the batch id in a small log table. Re-merging a batch
is therefore a no-op, and a restart resumes after the last logged batch; a crash between
the append and the log entry is harmless because the repeat finds nothing new.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField
from pyspark.sql.utils import AnalysisException

from trialframe.operators.sample_blocks import index_block, map_blocks, pack_samples
from trialframe.operators.signal import clean_samples, write_samples

# Samples are compared in Python workers, which need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SAMPLE_KEY = ["recording_id", "channel", "idx"]
#: Positions per block of a merge: small, so that little of the table is read again for a batch.
MERGE_BLOCK = 1 << 12
REVIEW_KEY = ["recording_id", "cue", "event", "channel"]


def ingest_samples(raw: DataFrame, out_dir: str) -> DataFrame:
    """Write clean samples to ``<out_dir>/samples`` (partitioned by recording) and disagreeing keys
    to ``<out_dir>/quarantine``; a rerun replaces both. Returns the written table.
    """
    clean, quarantine = clean_samples(raw)
    write_samples(clean, f"{out_dir}/samples")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return read_samples(raw.sparkSession, f"{out_dir}/samples")


def read_samples(spark: SparkSession, path: str) -> DataFrame:
    """A sample table written partitioned by recording (partition values are read back as bigint)."""
    return spark.read.parquet(path).select(F.col("recording_id").cast("bigint"), "channel", "idx", "value")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _is_merged(spark: SparkSession, target_dir: str, batch_id: str) -> bool:
    log = _read_or_none(spark, f"{target_dir}/_merged_batches")
    return log is not None and not log.filter(F.col("batch_id") == batch_id).isEmpty()


def compared_samples(batch: DataFrame, held: DataFrame | None) -> DataFrame:
    """The positions of ``batch`` that are new to ``held``, or whose copies disagree there or in the batch (``_disagree``).

    Both sides travel in packed blocks, and of ``held`` only the blocks that the batch touches.
    """
    def compare(at, channels):
        for name, p in channels.items():
            if name[0] == "+":
                new, differ = np.ones(len(p.idx), bool), p.disagree.copy()
                if before := channels.get("=" + name[1:]):
                    place = np.minimum(np.searchsorted(before.idx, p.idx), len(before.idx) - 1)
                    new = before.idx[place] != p.idx
                    value, known = before.value[place], before.n_values[place] > 0
                    same = (value == p.value) | (np.isnan(value) & np.isnan(p.value))
                    differ |= ~new & np.where(known & (p.n_values > 0), ~same, known != (p.n_values > 0))
                of = new | differ
                p, differ = p[of], differ[of]
                yield [pa.repeat(name[1:], len(differ)), pa.array(p.idx), pa.array(p.value, mask=p.n_values == 0), pa.array(differ)]

    def packed(samples: DataFrame, mark: str) -> DataFrame:
        return pack_samples(samples.withColumn("channel", F.concat(F.lit(mark), "channel")), index_block(MERGE_BLOCK))
    rows = packed(batch, "+")
    if held is not None:
        touched = batch.select("recording_id", index_block(MERGE_BLOCK).alias("_block")).distinct()
        before = held.withColumn("recording_id", F.col("recording_id").cast("bigint"))
        rows = rows.unionByName(packed(before, "=").join(touched, ["recording_id", "_block"], "left_semi"))
    return map_blocks(rows, compare, [StructField("channel", StringType()), StructField("idx", LongType()), StructField("value", DoubleType()),
                                      StructField("_disagree", BooleanType())])


def merge_sample_batch(spark: SparkSession, batch: DataFrame, target_dir: str, batch_id: str) -> bool:
    """Merge one arrival batch into the table that :func:`merged_samples` reads, by (recording_id, channel, idx).

    New keys are inserted; copies with the value already held change nothing. A key whose copies
    disagree, within the batch or with an earlier one, is quarantined for good, so the outcome does not
    depend on the order of batches. Returns False when the batch was already merged.
    """
    if _is_merged(spark, target_dir, batch_id):
        return False
    found = compared_samples(batch, _read_or_none(spark, f"{target_dir}/samples"))
    clean, disagreeing = found.filter("NOT _disagree").drop("_disagree"), found.filter("_disagree").select(*SAMPLE_KEY)
    # Disagreements are found against the table as it was, so they are written before it grows.
    disagreeing.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{target_dir}/quarantine")
    (clean.sortWithinPartitions(*SAMPLE_KEY)
     .write.mode("append").partitionBy("recording_id").parquet(f"{target_dir}/samples"))
    spark.createDataFrame([(batch_id,)], "batch_id string").write.mode("append").parquet(
        f"{target_dir}/_merged_batches")
    return True


def merged_samples(spark: SparkSession, target_dir: str) -> DataFrame:
    """The samples merged so far, without quarantined keys."""
    bad = spark.read.parquet(f"{target_dir}/quarantine").select(*SAMPLE_KEY)
    return read_samples(spark, f"{target_dir}/samples").join(bad, SAMPLE_KEY, "left_anti")


def current_reviews(reviews: DataFrame) -> DataFrame:
    """Latest decision per (recording_id, cue, event, channel); n_reviews = distinct review times.

    A null keep in the latest row stays null. Order of arrival does not matter.
    """
    d = reviews.select(*REVIEW_KEY, "keep", "reviewer", "reviewed_at").distinct()
    g = d.groupBy(*REVIEW_KEY).agg(
        F.max_by(F.struct("keep", "reviewer", "reviewed_at"), F.col("reviewed_at")).alias("_last"),
        F.count_distinct("reviewed_at").cast("bigint").alias("n_reviews"))
    return g.select(*REVIEW_KEY, "_last.keep", "_last.reviewer", "_last.reviewed_at", "n_reviews")


def merge_review_batch(spark: SparkSession, batch: DataFrame, target_dir: str) -> DataFrame:
    """Merge a batch of reviews into the decision table ``<target_dir>/decisions`` and return that table.

    ``<target_dir>/log`` keeps every distinct review. Only the decisions of the batch's recordings are
    written anew, so merging a batch again, or after a crash, gives the same table.
    """
    cols = [*REVIEW_KEY, "keep", "reviewer", "reviewed_at"]
    new = batch.select(*cols).distinct()
    log = _read_or_none(spark, f"{target_dir}/log")
    (new if log is None else new.subtract(log.select(*cols))).write.mode("append").parquet(f"{target_dir}/log")
    touched = spark.read.parquet(f"{target_dir}/log").join(batch.select("recording_id").distinct(), "recording_id", "left_semi")
    (current_reviews(touched).repartition("recording_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("recording_id").parquet(f"{target_dir}/decisions"))
    return read_decisions(spark, target_dir)


def read_decisions(spark: SparkSession, target_dir: str) -> DataFrame:
    """The decision table kept by :func:`merge_review_batch`, also while it is empty."""
    schema = ("cue string, event string, channel string, keep boolean, reviewer string, reviewed_at timestamp_ntz, "
              "n_reviews bigint, recording_id bigint")
    return spark.read.schema(schema).parquet(f"{target_dir}/decisions").select(
        *REVIEW_KEY, "keep", "reviewer", "reviewed_at", "n_reviews")
