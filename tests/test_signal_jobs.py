"""Signal level on a stream, delivered files, and jobs that write to a named folder."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from trialframe.plans import cohort, recordings
from trialframe.streaming.signal_monitor import live_signal_monitor, read_signal_report, start_signal_monitor


def test_monitor_counts_late_copies_once(spark, scratch_dir):
    # Made-up samples at 4 Hz: recording 1 is known, recording 2 is not; position 1 arrives three times.
    schema = "recording_id bigint, channel string, idx bigint, value double"
    deliveries = [[(1, "PFC", 1, 3.0), (1, "PFC", 5, None), (2, "PFC", 0, 9.0)], [(1, "PFC", 0, -4.0), (1, "PFC", 1, 3.0)],
                  [(1, "PFC", 1, 3.0), (1, "PFC", 2, None)]]
    fs = spark.createDataFrame([(1, 4)], "recording_id bigint, fs_hz int")
    for rows in deliveries:  # each delivery is a run of its own, so the state also survives restarts
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        stream = spark.readStream.schema(schema).parquet(f"{scratch_dir}/in")
        start_signal_monitor(stream, fs, f"{scratch_dir}/out", f"{scratch_dir}/state", available_now=True).awaitTermination()
    got = sorted(tuple(r) for r in read_signal_report(spark, f"{scratch_dir}/out").collect())
    assert got == [(1, "PFC", 0, 3, 1, pytest.approx(12.5**0.5), 4.0), (1, "PFC", 1, 1, 1, None, None)]


def test_monitor_equals_one_aggregate(spark):
    base = sf_dir("sf0.001")
    one = (spark.read.parquet(f"{base}/lfp_samples.parquet").dropDuplicates(["recording_id", "channel", "idx"])
           .join(spark.read.parquet(f"{base}/recordings.parquet"), "recording_id")
           .groupBy("recording_id", "channel", F.floor(F.col("idx") / F.col("fs_hz")).alias("second"))
           .agg(F.count("*").alias("n"), F.round(F.sqrt(F.avg(F.col("value") ** 2)), 6).alias("rms"), F.max(F.abs("value")).alias("peak")))
    got = live_signal_monitor(spark, base).select("recording_id", "channel", "second", "n_samples", F.round("rms", 6), "peak")
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, map(tuple, one.collect())))


@pytest.mark.parametrize("job", [cohort.ingest_visits, recordings.load_lfp_samples, recordings.upsert_trial_reviews])
def test_rerun_on_the_same_target_changes_nothing(spark, scratch_dir, job):
    first = sorted(map(str, job(spark, sf_dir("sf0.001"), target=scratch_dir).collect()))
    assert first and sorted(map(str, job(spark, sf_dir("sf0.001"), target=scratch_dir).collect())) == first
