"""Response tables over accepted trials, file names of a delivery, and even shards."""

import os

import numpy as np
import pytest
from conftest import sf_dir
from pyspark.sql import functions as F

from trialframe.bands import Bank, FeatureSpec
from trialframe.plans import recordings

SPEC = FeatureSpec(low=Bank((4, 8), (3.0, 4.0), (("theta", 4, 10),), early=9), high=Bank((30, 50), (6.0, 7.0), (("gamma_lo", 30, 60),), early=40))


@pytest.fixture(scope="module")
def epochs(spark):
    rng = np.random.default_rng(3)  # made-up signals: five animals, one of them without saline trials
    rows = []
    for n, (animal, treatment, cue) in enumerate([(a, "ChABC" if a in ("rat1", "rat2", "rat5") else "Vehicle", c)
                                                  for a in ("rat1", "rat2", "rat3", "rat4") for c in ("coke", "coke", "saline")] + [("rat5", "ChABC", "coke")]):
        for channel in ("PFC", "HPC"):
            signal = rng.normal(size=4000) * (1 + (np.arange(4000) > 2000) * (cue == "coke"))
            rows.append((n, cue, f"e{n % 3}", channel, animal, treatment, signal.tolist()))
    rows.append((99, "saline", "flat", "PFC", "rat1", "ChABC", [0.0] * 4000))
    return spark.createDataFrame(rows, "recording_id long, cue string, event string, channel string, animal string, treatment string, samples array<double>"), rows


def test_sums_of_decibels_do_not_grow_with_trials(spark, epochs):
    table, _ = epochs
    many = table.filter("event != 'flat'").withColumn("recording_id", F.explode(F.sequence(F.lit(1), F.lit(12)))).repartition(40)
    sums = recordings.decibel_sums(many, SPEC, start=3390).withColumn("trials", F.col("n")[0])
    for r in sums.groupBy("animal", "cue", "channel", "freq").agg(F.count("n").alias("rows"), F.sum("trials").alias("trials")).collect():
        assert r.rows <= recordings.SHARES
        assert r.trials == (24 if r.cue == "coke" and r.animal != "rat5" else 12)


def test_unpacked_trials_equal_the_cut_epochs(spark):
    base = sf_dir("sf0.01")
    got = recordings.curated_trial_samples(spark, base).cache()
    key = ["recording_id", "cue", "event"]
    trials = recordings.apply_trial_reviews(spark, base).select(*key)
    assert got.count() == trials.count() * 4000 > 0
    long = got.select(*key, "offset", F.expr("stack(2, 'PFC', pfc, 'HPC', hpc) AS (channel, value)"))
    cut = recordings.extract_epochs(spark, base).join(trials, key, "left_semi").select(*long.columns)
    assert long.exceptAll(cut).count() == 0 and cut.exceptAll(long).count() == 0
    assert got.filter("time_ms != (offset - 2000) / 2").count() == 0


def test_channels_of_a_presentation_are_compared(spark):
    rows = [(1, "coke", "a", "PFC", True, "x"), (1, "coke", "a", "HPC", False, "y"), (1, "coke", "b", "PFC", True, "x"),
            (2, "coke", "a", "PFC", None, "x"), (2, "coke", "a", "HPC", False, "x")]
    decisions = spark.createDataFrame(rows, "recording_id long, cue string, event string, channel string, keep boolean, reviewer string")
    got = {r.recording_id: r for r in recordings.compare_channel_reviews(decisions).collect()}
    assert set(got) == {1, 2} and (got[1].keep_pfc, got[1].keep_hpc, got[1].agree, got[1].same_reviewer) == (True, False, False, False)
    assert got[2].agree is None and got[2].same_reviewer
