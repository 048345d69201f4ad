"""Packed blocks of samples against a grouped aggregate over single samples."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from trialframe.operators import sample_blocks as SB
from trialframe.operators import signal as G

SCHEMA = "recording_id long, channel string, idx long, value double"


@pytest.mark.parametrize("shuffled", [False, True])
def test_status_equals_counting_single_samples(spark, shuffled):
    rng = np.random.default_rng(3)  # made-up samples: copies, nulls, NaN and copies that disagree
    values = [None, float("nan"), float("-inf"), -1.5, 2.0]
    rows = [(r, c, i, values[rng.integers(0, 5)]) for r in (1, 2) for c in ("PFC", "REF") for i in range(-40, 60) for _ in range(rng.integers(0, 4))]
    if shuffled:
        rows = [rows[k] for k in rng.permutation(len(rows))]
    raw = spark.createDataFrame(rows, SCHEMA).repartition(3)
    plain = raw.groupBy("recording_id", "channel", "idx").agg(
        F.count("*").alias("_copies"), F.count("value").alias("_nv"), F.max("value").alias("value"), F.min("value").alias("_low"))
    differ = ((F.col("_nv") > 0) & (F.col("_nv") < F.col("_copies"))) | F.coalesce(F.col("_low") != F.col("value"), F.lit(False))
    want = plain.withColumn("_disagree", differ).drop("_low")
    assert sorted(map(str, G.sample_keys_status(raw, 16).collect())) == sorted(map(str, want.collect()))


def test_samples_in_order_travel_as_a_few_rows(spark):
    raw = spark.range(0, 20_000, 1, 2).selectExpr("1L AS recording_id", "'PFC' AS channel", "id AS idx", "id / 7D AS value")
    assert SB.pack_samples(raw, SB.index_block(5_000)).count() == 4
    assert G.sample_keys_status(raw, 5_000).filter("value = idx / 7D AND NOT _disagree").count() == 20_000
