"""Closed-form answers on tiny inputs built here (signals, groups, confusion tables)."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from trialframe.operators import aggregates as A
from trialframe.operators import inference as I
from trialframe.operators import metrics as M
from trialframe.operators import signal as G
from trialframe.operators.lda import fit_lda
from trialframe.operators.normality import shapiro_wilk
from trialframe.operators.pca import contrib_table, fit_correlation_pca

APPROX = dict(rel=1e-5, abs=1e-6)


def test_half_even_sample_index(spark):
    events = spark.createDataFrame([(1, "\tCoke ", "a", 1, 2.5), (1, "coke\n", "b", 1, 3.5)],
                                   "recording_id long, cue string, event string, seq long, ts_s double")
    rates = spark.createDataFrame([(1, 1)], "recording_id long, fs_hz int")
    got = {r.event: r.center_idx for r in G.presentations(events, rates).collect()}
    assert got == {"a": 2, "b": 4}


def test_dedup_last_keeps_last_value_at_first_position(spark):
    df = spark.createDataFrame([("a", 1, 10.0), ("b", 2, 20.0), ("a", 3, 30.0)], "event string, seq int, ts double")
    rows = {r["event"]: r for r in A.dedup_last(df, ["event"], "seq", ["ts"]).collect()}
    assert rows["a"]["ts"] == 30.0 and rows["a"]["first_seq"] == 1
    assert rows["b"]["ts"] == 20.0


def _epoch(spark, values, channel="PFC"):
    rows = [(1, "coke", "e1", channel, i, float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "recording_id long, cue string, event string, channel string, offset int, value double")


def test_sliding_rms_shrinking_tail(spark):
    out = G.sliding_rms(_epoch(spark, [3, 4, 0, 0]), size=2).orderBy("offset").collect()
    assert [r["rms"] for r in out] == pytest.approx([3.535534, 2.828427, 0.0, 0.0], **APPROX)


def test_spike_flags_preceding_windows(spark):
    vals = [1.0] * 4000
    vals[1000] = 100.0
    flags = G.flag_artifacts(G.sliding_rms(_epoch(spark, vals), 500), 1.8).collect()[0]
    assert (flags["first_flagged"], flags["last_flagged"], flags["n_flagged"]) == (501, 1000, 500)


def test_last_sample_spike_flags_only_last_offset(spark):
    vals = [1.0] * 4000
    vals[-1] = 2.0
    r = G.flag_artifacts(G.sliding_rms(_epoch(spark, vals), 500), 1.8).collect()[0]
    assert (r["n_flagged"], r["first_flagged"]) == (1, 3999)
    full = G.flag_artifacts(G.sliding_rms(_epoch(spark, vals), 500, full_only=True), 1.8).collect()[0]
    assert full["n_flagged"] == 0


def test_epochs_at_recording_edges(spark):
    n = 10000
    rows = [(7, ch, i, 1.0 if ch != "REF" else 0.5) for ch in ("PFC", "HPC", "REF") for i in range(n)]
    samples = spark.createDataFrame(rows, "recording_id long, channel string, idx long, value double")
    pres = spark.createDataFrame([(7, "coke", f"e{c}", c) for c in (1999, 2000, 8000, 8001)],
                                 "recording_id long, cue string, event string, center_idx long")
    ep = G.extract_epochs(samples, pres)
    got = sorted(r["event"] for r in ep.select("event").distinct().collect())
    assert got == ["e2000", "e8000"]
    assert ep.filter("event = 'e2000'").count() == 8000
    assert ep.agg(F.min("value"), F.max("value")).first() == (0.5, 0.5)


def test_epochs_short_when_a_sample_is_missing(spark):
    rows = [(7, ch, i, 1.0) for ch in ("PFC", "HPC", "REF") for i in range(6000) if not (ch == "REF" and i == 2500)]
    samples = spark.createDataFrame(rows, "recording_id long, channel string, idx long, value double")
    pres = spark.createDataFrame([(7, "coke", "a", 2400), (7, "coke", "b", 4600)],
                                 "recording_id long, cue string, event string, center_idx long")
    got = {r[0] for r in G.extract_epochs(samples, pres).select("event").distinct().collect()}
    assert got == set()  # a misses REF at 2500, b runs past the last sample


def test_welch_anova_three_groups(spark):
    df = spark.createDataFrame([(g, float(v)) for g, vs in (("a", (1, 2, 3)), ("b", (2, 4, 6)), ("c", (5, 8, 11)))
                                for v in vs], "g string, x double")
    r = I.welch_anova(I.group_moments(df, "x", "g")).first()
    assert r["k"] == 3 and r["df1"] == 2
    assert (r["f"], r["df2"], r["p"]) == pytest.approx((5.010347, 3.375154, 0.097653), **APPROX)


def test_welch_t_two_groups(spark):
    df = spark.createDataFrame([(g, float(v)) for g, vs in (("a", (1, 2, 3)), ("b", (2, 4, 6))) for v in vs],
                               "g string, x double")
    r = I.welch_t_test(I.group_moments(df, "x", "g"), "g", "a", "b").first()
    assert (r["t"], r["df"]) == pytest.approx((-1.549193, 2.941176), **APPROX)
    assert r["ci_low"] < r["diff"] < r["ci_high"]


def test_welch_t_missing_group_gives_one_null_row(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0)], "g string, x double")
    rows = I.welch_t_test(I.group_moments(df, "x", "g"), "g", "a", "b").collect()
    assert len(rows) == 1 and rows[0]["t"] is None and rows[0]["n_b"] == 0


def test_shapiro_wilk_three_points(spark):
    df = spark.createDataFrame([("g", 1.0), ("g", 2.0), ("g", 3.0)], "c string, x double")
    r = shapiro_wilk(df, "x", "c").first()
    assert (r["w"], r["p"]) == pytest.approx((1.0, 1.0), **APPROX)


def test_shapiro_wilk_rejects_skewed_sample(spark):
    rng = np.random.default_rng(3)
    vals = [("n", float(x)) for x in rng.normal(size=200)] + [("e", float(x)) for x in rng.exponential(size=200)]
    out = {r["c"]: r for r in shapiro_wilk(spark.createDataFrame(vals, "c string, x double"), "x", "c").collect()}
    assert out["n"]["p"] > 0.01 and out["e"]["p"] < 1e-6
    assert 0.9 < out["n"]["w"] <= 1


def test_simple_regression_and_pearson(spark):
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip(range(1, 6), (2, 4, 5, 4, 5))], "x double, y double")
    from trialframe.plans.cohort import ols_summary
    r = ols_summary(df, "y", "x").first()
    assert (r["slope"], r["intercept"], r["r2"], r["se_slope"]) == pytest.approx((0.6, 2.2, 0.6, 0.282843), **APPROX)
    p = I.pearson_test(df, "x", "y").first()
    assert p["r"] == pytest.approx(0.774597, **APPROX)
    assert p["p"] == pytest.approx(r["p_slope"], **APPROX)


def test_two_variable_pca(spark):
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip(range(1, 6), (2, 4, 5, 4, 5))], "x double, y double")
    m = fit_correlation_pca(df, ["x", "y"], "x")
    r = 0.7745966692414834
    assert list(m.eigenvalues) == pytest.approx([1 + r, 1 - r], **APPROX)
    c = {row["variable"]: row for row in contrib_table(spark, m, (1, 2)).collect()}
    assert c["x"]["contrib_1"] == pytest.approx(50.0, **APPROX)


def test_lda_two_classes(spark):
    df = spark.createDataFrame([("a", 0.0), ("a", 2.0), ("b", 4.0), ("b", 6.0)], "k string, x double")
    m = fit_lda(df, "k", ["x"])
    assert m.pooled[0, 0] == pytest.approx(2.0)
    probe = spark.createDataFrame([(3.0,)], "x double")
    post = m.posterior_frame(probe, ["x"]).first()
    assert (post["_post0"], post["_post1"]) == pytest.approx((0.5, 0.5))


def test_confusion_kappa_and_hard_auc(spark):
    rows = [(1.0, 1.0)] * 3 + [(1.0, 0.0)] * 2 + [(0.0, 0.0)] * 4 + [(0.0, 1.0)]
    df = spark.createDataFrame(rows, "prediction double, label double")
    c = M.binary_confusion(df).first()
    assert (c["tp"], c["fp"], c["tn"], c["fn"]) == (3, 2, 4, 1)
    assert (c["accuracy"], c["auc_hard"]) == pytest.approx((0.7, 0.708333), **APPROX)
    rep = M.classification_report(df, "prediction", "label").first()
    assert rep["kappa"] == pytest.approx(0.4, **APPROX)
    assert rep["acc_low"] < 0.7 < rep["acc_high"]


def test_auc_equals_pairwise_probability(spark):
    rng = np.random.default_rng(5)
    rows = [("p" if rng.random() < 0.4 else "n", float(rng.integers(0, 6))) for _ in range(300)]
    df = spark.createDataFrame(rows, "y string, s double")
    got = M.roc_auc(df, "s", "y", "p").first()["auc"]
    pos = [s for y, s in rows if y == "p"]
    neg = [s for y, s in rows if y == "n"]
    want = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert got == pytest.approx(want, **APPROX)
    curve = M.roc_curve(df, "s", "y", "p").collect()
    pts = sorted([(r["fpr"], r["tpr"]) for r in curve])
    area = sum((x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(pts, pts[1:]))
    assert area == pytest.approx(want, **APPROX)


def test_corr_matrix_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0, None), (2.0, 5.0, 3.0), (3.0, 5.0, 1.0)], "a double, b double, c double")
    out = {(r["x"], r["y"]): r for r in A.corr_matrix(df, ["a", "b", "c"]).collect()}
    assert out[("a", "b")]["corr"] is None and out[("b", "b")]["corr"] is None
    assert out[("a", "a")]["corr"] == 1.0
    assert out[("a", "c")]["n"] == 2 and out[("a", "c")]["corr"] == pytest.approx(-1.0)


def test_t_quantile_and_tails(spark):
    from trialframe.functions import distributions as D
    df = spark.createDataFrame([(10.0, 2.228139, 1.959964)], "df double, t double, z double")
    r = df.select(D.t_quantile(0.975, "df").alias("q"), D.t_two_sided_p("t", "df").alias("p"),
                  D.normal_quantile(F.lit(0.975)).alias("zq"), D.normal_upper_tail("z").alias("zp"),
                  D.f_upper_tail(F.lit(1.0), F.lit(1.0), F.lit(1e6)).alias("fp")).first()
    assert r["q"] == pytest.approx(2.228139, abs=1e-6)
    assert r["p"] == pytest.approx(0.05, abs=1e-6)
    assert r["zq"] == pytest.approx(1.959964, abs=1e-6)
    assert r["zp"] == pytest.approx(0.025, abs=1e-6)
    assert r["fp"] == pytest.approx(0.3173105, abs=1e-5)
