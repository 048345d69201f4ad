"""Laws of the jobs: determinism, idempotent merges, exact round trips, stream equals batch."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from trialframe.bands import FEATURES
from trialframe.operators import classify as C
from trialframe.operators import signal as G
from trialframe.plans import cohort, cues, recordings
from trialframe.sources.lfp import merge_review_batch, merge_sample_batch, merged_samples, read_decisions
from trialframe.sources.tables import read_table


def _rows(df, cols=None):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_split_ignores_partitioning_and_depends_on_seed(spark):
    rows = cues.feature_rows(spark, sf_dir("sf0.01"))
    key = ["trial_n", "cue", *FEATURES]
    a = C.seeded_split(rows, key, 1234).select("trial_n", "cue", "split")
    b = C.seeded_split(rows.repartition(7).orderBy(F.rand(3)), key, 1234).select("trial_n", "cue", "split")
    c = C.seeded_split(rows, key, 99).select("trial_n", "cue", "split")
    assert _rows(a) == _rows(b)
    assert _rows(a) != _rows(c)
    n = rows.count()
    n_train = a.filter("split = 'train'").count()
    assert abs(n_train - 0.7 * n) <= 4 * (0.21 * n) ** 0.5


def _samples(spark, rows):
    return spark.createDataFrame(rows, "recording_id long, channel string, idx long, value double")


def test_sample_merge_is_idempotent_and_order_free(spark, scratch_dir):
    # Made-up samples: three recordings, re-sent copies and a null value.
    base = [(r, ch, i, float(i % 7) if (r, i) != (2, 5) else None) for r in (1, 2, 3) for ch in ("PFC", "REF")
            for i in range(40)]
    raw = _samples(spark, base + base[:10])
    batches = [(f"b{k}", raw.filter(F.pmod(F.col("idx"), F.lit(3)) == k)) for k in range(3)]
    one, two = os.path.join(scratch_dir, "one"), os.path.join(scratch_dir, "two")
    for bid, b in batches:
        merge_sample_batch(spark, b, one, bid)
    for bid, b in batches[::-1] + batches[:2]:
        merge_sample_batch(spark, b, two, bid)
    assert merge_sample_batch(spark, batches[0][1], two, "b0") is False
    clean, _ = G.clean_samples(raw)
    want = _rows(clean)
    assert _rows(merged_samples(spark, one)) == want
    assert _rows(merged_samples(spark, two)) == want


def test_copies_that_disagree_across_batches_are_quarantined_for_good(spark, scratch_dir):
    # Made-up deliveries: position 0 arrives with two values, position 1 with a value and as null.
    first, second = _samples(spark, [(1, "PFC", 0, 1.0), (1, "PFC", 1, 5.0), (1, "PFC", 2, 7.0)]), _samples(
        spark, [(1, "PFC", 0, 2.0), (1, "PFC", 1, None), (1, "PFC", 2, 7.0), (1, "PFC", 3, None)])
    for name, order in (("ab", (first, second, first)), ("ba", (second, first, second))):
        for i, batch in enumerate(order):
            merge_sample_batch(spark, batch, f"{scratch_dir}/{name}", f"b{i}")
        assert _rows(merged_samples(spark, f"{scratch_dir}/{name}")) == [(1, "PFC", 2, 7.0), (1, "PFC", 3, None)]


def test_disagreeing_copies_are_quarantined(spark):
    raw = _samples(spark, [(1, "PFC", 0, 1.0), (1, "PFC", 0, 2.0), (1, "PFC", 1, None), (1, "PFC", 1, 3.0),
                           (1, "PFC", 2, 4.0), (1, "PFC", 2, 4.0)])
    clean, quarantine = G.clean_samples(raw)
    assert _rows(clean) == [(1, "PFC", 2, 4.0)]
    assert sorted(r["idx"] for r in quarantine.collect()) == [0, 1]


def test_review_merge_latest_wins_in_any_order(spark, scratch_dir):
    t = dt.datetime(2026, 1, 1)
    # Made-up review decisions for two channels of one presentation.
    rows = [(1, "coke", "e1", "PFC", True, "r1", t), (1, "coke", "e1", "PFC", False, "r2", t + dt.timedelta(days=1)),
            (1, "coke", "e1", "HPC", None, "r1", t), (1, "coke", "e1", "HPC", None, "r1", t)]
    schema = "recording_id long, cue string, event string, channel string, keep boolean, reviewer string, reviewed_at timestamp_ntz"
    df = spark.createDataFrame(rows, schema)
    a, b = os.path.join(scratch_dir, "a"), os.path.join(scratch_dir, "b")
    merge_review_batch(spark, df.limit(2), a)
    merge_review_batch(spark, df, a)
    merge_review_batch(spark, df, b)
    merge_review_batch(spark, df, b)
    ca, cb = read_decisions(spark, a), read_decisions(spark, b)
    assert _rows(ca) == _rows(cb)
    got = {r["channel"]: r for r in ca.collect()}
    assert got["PFC"]["keep"] is False and got["PFC"]["n_reviews"] == 2
    assert got["HPC"]["keep"] is None and got["HPC"]["n_reviews"] == 1


def test_epoch_store_partition_round_trip(spark, scratch_dir):
    base = sf_dir("sf0.01")
    rows = recordings.epoch_store_rows(spark, base).cache()
    path = os.path.join(scratch_dir, "store")
    recordings.write_epoch_store(rows, path)
    recordings.write_epoch_store(rows, path)  # a rerun replaces the store
    back = recordings.read_epoch_store(spark, path)
    assert back.count() == rows.count()
    one = rows.select("treatment", "cue", "channel").first()
    part = spark.read.parquet(f"{path}/treatment={one[0]}/cue={one[1]}/channel={one[2]}")
    want = rows.filter((F.col("treatment") == one[0]) & (F.col("cue") == one[1]) & (F.col("channel") == one[2]))
    cols = ["recording_id", "event", "trial", "trial_n"]
    assert _rows(part, cols) == _rows(want, cols)
    assert all(len(r["samples"]) == 4000 for r in back.collect())


def test_catalog_fails_on_unknown_animal(spark):
    recs = spark.createDataFrame([(1, "CUE1_Ephys1_rat1_b1", dt.datetime(2026, 1, 1), 2000),
                                  (2, "CUE1_Ephys1_mouse1_b2", dt.datetime(2026, 1, 1), 2000)],
                                 "recording_id long, session_name string, started_at timestamp_ntz, fs_hz int")
    animals = spark.createDataFrame([("rat1", "ChABC")], "animal string, treatment string")
    with pytest.raises(ValueError, match=r"\[2\]"):
        recordings.checked_catalog(recs, animals)


def test_ingest_quarantines_invalid_and_clashing_rows(spark, scratch_dir):
    v = read_table(spark, sf_dir("sf0.001"), "visits")
    first = v.first().asDict()
    # Made-up invalid rows: an unknown rating, and a second different row under an existing scan id.
    bad = dict(first, cdr=3.0, mri_id="X_MR1")
    clash = dict(first, age=first["age"] + 1)
    raw = v.unionByName(spark.createDataFrame([bad, clash], v.schema))
    out = cohort.ingest_visit_table(raw, scratch_dir)
    ids = {r["mri_id"] for r in out.select("mri_id").collect()}
    assert "X_MR1" not in ids and first["mri_id"] not in ids
    q = {r["mri_id"] for r in spark.read.parquet(scratch_dir + "/visits_quarantine").collect()}
    assert {"X_MR1", first["mri_id"]} <= q


def test_gap_runs_add_up_to_missing_positions(spark):
    base = sf_dir("sf0.1")
    gaps = recordings.recording_gap_report(spark, base).groupBy("recording_id", "channel").agg(
        F.sum("gap_length").alias("g"))
    q = recordings.recording_quality_report(spark, base).join(gaps, ["recording_id", "channel"], "left")
    assert q.filter(F.coalesce(F.col("g"), F.lit(0)) != F.col("n_missing")).count() == 0


def test_gap_runs_across_block_edges(spark):
    rows = [(1, "PFC", i, 0.0) for i in list(range(0, 5)) + list(range(9, 20)) + list(range(26, 40))]
    df = spark.createDataFrame(rows, "recording_id long, channel string, idx long, value double")
    got = sorted((r["gap_start"], r["gap_length"]) for r in recordings.gap_runs(df, ["recording_id", "channel"], 8).collect())
    assert got == [(5, 4), (20, 6)]


def test_no_complete_feature_rows_gives_empty_typed_results(spark):
    base = sf_dir("odd")  # every row of this copy misses at least one feature
    assert cues.train_cue_classifier(spark, base).count() == 0
    assert cues.cue_feature_pca(spark, base).columns == ["component", "eigenvalue", "sd", "share", "cum_share"]
    assert cues.cue_feature_pca(spark, base).count() == 0
    assert cues.cue_logistic_coefficients(spark, base).count() == 0
    assert recordings.build_epoch_store(spark, base).columns[-1] == "samples"


def test_out_of_bag_curve_shape(spark):
    from trialframe.plans.cohort_models import cdr_forest_oob_error
    out = cdr_forest_oob_error(spark, sf_dir("sf0.01"), trees=12).orderBy("trees").collect()
    assert [r["trees"] for r in out] == list(range(1, 13))
    for r in out:
        for c in ("oob_error", "err_0", "err_05", "err_1", "err_2"):
            assert r[c] is None or 0.0 <= r[c] <= 1.0


def test_feature_files_round_trip(spark, scratch_dir):
    base = sf_dir("sf0.01")
    table = recordings.lfp_trial_features(spark, base)
    files = recordings.write_feature_files(table, os.path.join(scratch_dir, "files"))
    back = cues.assemble_feature_files(spark, {c: p for c, p in files.items() if table.filter(F.col("cue") == c).count()},
                                       recordings.FILE_KEY)
    cols = [*recordings.FILE_KEY, "cue", *FEATURES]
    assert _rows(back, cols) == _rows(table, cols)


def test_approximate_quantiles_within_rank_bound(spark):
    from trialframe.plans.recordings import approx_channel_median
    base = sf_dir("sf0.1")
    v = cohort.visits(spark, base)
    got = {r["cohort"]: r for r in cohort.approx_box_summary(spark, base).collect()}
    for c, r in got.items():
        xs = sorted(x[0] for x in v.filter(F.col("cohort") == c).select("nwbv").collect())
        n = len(xs)
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            ranks = [i + 1 for i, x in enumerate(xs) if x == r[name]]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n
    med = approx_channel_median(spark, sf_dir("sf0.01")).collect()
    raw = read_table(spark, sf_dir("sf0.01"), "lfp_samples").dropDuplicates(["recording_id", "channel", "idx"])
    for r in med:
        xs = sorted(x[0] for x in raw.filter((F.col("recording_id") == r["recording_id"]) & (F.col("channel") == r["channel"])
                                             & F.col("value").isNotNull()).select("value").collect())
        ranks = [i + 1 for i, x in enumerate(xs) if x == r["approx_median"]]
        assert r["n"] == len(xs) and min(abs(k - len(xs) / 2) for k in ranks) <= 0.01 * len(xs)
