"""Model and test tables over whole data against NumPy and against the laws they must keep."""

import math

import numpy as np
import pytest
from conftest import sf_dir
from pyspark.sql import functions as F

from trialframe.operators import inference
from trialframe.plans import cohort, cohort_models, nuclei
from trialframe.sources.tables import NUCLEUS_COLUMNS

BASE = sf_dir("sf0.01")


@pytest.fixture(scope="module")
def components(spark):
    """(measurements, eigenvalues, eigenvectors by column) of all complete samples, by NumPy."""
    rows = spark.read.parquet(f"{BASE}/nuclei.parquet").distinct().dropna().select("id", *NUCLEUS_COLUMNS).toPandas()
    x = rows[NUCLEUS_COLUMNS].to_numpy()
    values, vectors = np.linalg.eigh(np.corrcoef(x.T))
    return rows, values[::-1], vectors[:, ::-1]


def test_component_tables(spark, components):
    rows, values, vectors = components
    load = {(r.variable, r.component): r.loading for r in nuclei.nuclei_pca_loadings(spark, BASE).collect()}
    for k in range(3):
        got = np.array([load[c, k + 1] for c in NUCLEUS_COLUMNS])
        assert abs(got @ vectors[:, k]) == pytest.approx(1, abs=1e-6)
    need = int(np.argmax(np.cumsum(values) / values.sum() >= 0.9)) + 1
    assert nuclei.nuclei_pca_select(spark, BASE).first().k == need
    scores = {r.id: (r.pc1, r.pc2) for r in nuclei.nuclei_pca_scores(spark, BASE).collect()}
    x = rows[NUCLEUS_COLUMNS].to_numpy()
    mine = (x - x.mean(axis=0)) / x.std(axis=0) @ np.array([[load[c, k] for k in (1, 2)] for c in NUCLEUS_COLUMNS])
    assert np.allclose(mine, [scores[i] for i in rows["id"]], atol=1e-6)
    cos2 = {r.variable: r for r in nuclei.nuclei_pca_cos2(spark, BASE).collect()}
    for c, r in cos2.items():
        assert r.cos2_12 == pytest.approx(sum(load[c, k] ** 2 * values[k - 1] for k in (1, 2)), rel=1e-6)
    contrib = nuclei.nuclei_pca_contrib(spark, BASE).collect()
    names = [n for n in contrib[0].asDict() if n != "variable"]
    assert all(sum(r[n] for r in contrib) == pytest.approx(100) for n in names)


def test_discriminant_axes_and_coordinates(spark):
    axes = cohort_models.cdr_lda_axes(spark, BASE).collect()
    share = [next(r.share for r in axes if r.axis == a) for a in (1, 2, 3)]
    assert share == sorted(share, reverse=True) and sum(share) == pytest.approx(1)
    coef = {(r.axis, r.predictor): r.coef for r in axes}
    rows = cohort_models.model_rows(spark, BASE).select("subject_id", *cohort_models.PREDICTORS).toPandas().set_index("subject_id")
    at = cohort_models.cdr_lda_project(spark, BASE).toPandas().set_index("subject_id")
    a, b = rows.index[0], rows.index[-1]
    for axis in (1, 2, 3):
        moved = sum(coef[axis, p] * (rows.loc[a, p] - rows.loc[b, p]) for p in cohort_models.PREDICTORS)
        assert moved == pytest.approx(at.loc[a, f"ld{axis}"] - at.loc[b, f"ld{axis}"], abs=1e-8)


def test_rate_tests_and_regressions(spark):
    rates = cohort.subject_rates(cohort.visits(spark, BASE)).toPandas()
    pairs = cohort.pairwise_bonferroni_rates(spark, BASE).collect()
    assert len(pairs) == 3
    for r in pairs:
        x, y = (rates.loc[rates.cohort == g, "rate"] for g in (r[0], r[1]))
        t = (x.mean() - y.mean()) / math.sqrt(x.var() / len(x) + y.var() / len(y))
        assert abs(r.t) == pytest.approx(abs(t), rel=1e-9)
    terms = cohort.ols_by_subject(spark, BASE)
    v = cohort.visits(spark, BASE).groupBy("subject_id").agg(F.collect_list(F.struct("mr_delay", "nwbv")).alias("p"), F.count("*").alias("n")).filter("n >= 3").first()
    slope, intercept = np.polyfit([p[0] for p in v.p], [p[1] for p in v.p], 1)
    got = {r.term: r.estimate for r in terms.filter(F.col("subject_id") == v.subject_id).collect()}
    assert sorted(got.values()) == pytest.approx(sorted([slope, intercept]))


def test_crosstab_counts_every_prediction(spark):
    table = cohort_models.cdr_crosstab(spark, BASE).collect()
    predicted = cohort_models.cdr_lda_predict(spark, BASE).groupBy("predicted", "cdr").count().collect()
    assert {(r.predicted, r.actual): r.n for r in table if r.n} == {(r.predicted, r.cdr): r["count"] for r in predicted}
    assert len(table) == len({r.predicted for r in table}) * len({r.actual for r in table})


def test_ranked_measurements(spark):
    contrib = {r.variable: r.contrib_12 for r in nuclei.nuclei_pca_contrib(spark, BASE).collect()}
    top = sorted(nuclei.top_contributing_variables(spark, BASE).collect(), key=lambda r: r["rank"])
    assert [r.variable for r in top] == sorted(contrib, key=lambda v: (-contrib[v], v))[:10]
    assert [r["rank"] for r in top] == list(range(1, 11))


def test_regression_on_several_terms(spark):
    rng = np.random.default_rng(7)
    x = np.column_stack([rng.normal(70, 8, 60), rng.integers(0, 2, 60), rng.normal(size=60)])
    y = 3 + x @ [0.1, -2.0, 0.5] + rng.normal(size=60)
    table = spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, y, strict=True)] + [(1.0, None, 2.0, 3.0)], "a double, b double, c double, y double")
    X = np.column_stack([np.ones(60), x])
    beta, rss = np.linalg.lstsq(X, y, rcond=None)[:2]
    error = np.sqrt(rss[0] / 56 * np.diag(np.linalg.inv(X.T @ X)))
    got = {r.term: r for r in inference.multiple_regression(table, "y", ["a", "b", "c"]).collect()}
    for k, term in enumerate(["intercept", "a", "b", "c"]):
        assert (got[term].estimate, got[term].std_error, got[term].t) == pytest.approx((beta[k], error[k], beta[k] / error[k]))
        assert got[term].n == 60 and got[term].r_squared == pytest.approx(1 - rss[0] / ((y - y.mean()) ** 2).sum())
    with pytest.raises(ValueError, match="dependent"):
        inference.multiple_regression(table.withColumn("d", F.col("a") - 2 * F.col("c")), "y", ["a", "c", "d"])
    with pytest.raises(ValueError, match="rows"):
        inference.multiple_regression(table.limit(4), "y", ["a", "b", "c"])
    terms = {r.term: r.estimate for r in cohort.adjusted_atrophy_rates(spark, BASE).collect()}
    assert set(terms) == {"intercept", "converted", "demented", "age", "sex_m", "educ"} and terms["demented"] < 0
