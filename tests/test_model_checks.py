"""Model choice over folds of animals, drift between two tables, and diagnoses from components."""

import numpy as np
import pytest
from conftest import sf_dir
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from trialframe.plans import model_checks, nuclei
from trialframe.sources.tables import NUCLEUS_COLUMNS


def test_distance_equals_comparing_all_values(spark):
    rng = np.random.default_rng(8)
    old, new = rng.integers(0, 12, 70).astype(float), rng.integers(3, 15, 45).astype(float)
    rows = [("coke", float(v), 1.0) for v in old] + [("coke", None, 1.0), ("coke", float("nan"), 2.0), ("other", 5.0, 5.0), ("saline", 1.0, None)]
    fresh = [("coke", float(v), 3.0) for v in new] + [("saline", 2.0, 4.0)]
    table = "cue string, a double, b double"
    got = {(r.feature, r.cue): r for r in model_checks.compare_distributions(
        spark.createDataFrame(rows, table), spark.createDataFrame(fresh, table), ["a", "b", ], "cue", ("coke", "saline")).collect()}
    gap = max(abs((old <= v).mean() - (new <= v).mean()) for v in range(15))
    r = got["a", "coke"]
    assert (r.n_archive, r.n_recorded) == (70, 45) and r.distance == pytest.approx(gap)
    assert (r.mean_archive, r.mean_recorded) == (pytest.approx(old.mean()), pytest.approx(new.mean()))
    assert got["b", "coke"].distance == 1 and got["a", "saline"].distance == 1
    r = got["b", "saline"]
    assert (r.n_archive, r.n_recorded, r.mean_archive, r.distance) == (0, 1, None, None)


def test_same_values_have_no_distance(spark):
    one = spark.createDataFrame([("coke", float(i % 4)) for i in range(40)], "cue string, a double")
    got = model_checks.compare_distributions(one, one.union(one), ["a"], "cue", ("coke", "saline")).collect()
    assert {r.cue: r.distance for r in got} == {"coke": 0.0, "saline": None}


def test_folds_keep_animals_together(spark):
    rows = spark.range(700).select((F.col("id") % 13).alias("n"), "id").withColumn("animal", F.when(F.col("n") > 0, F.concat(F.lit("rat"), "n")))
    dealt = model_checks.deal_folds(rows, "animal")
    per = dealt.groupBy("fold").agg(F.count_distinct("n").alias("n"), F.count(F.lit(1)).alias("rows")).collect()
    assert sorted(r.n for r in per) == [2, 2, 3, 3, 3] and sum(r.rows for r in per) == 700
    assert dealt.select("n", "fold").distinct().count() == 13


def test_the_model_that_sees_the_signal_is_best(spark, scratch_dir):
    rng = np.random.default_rng(9)
    rows = [(f"rat{i % 10}", float(y), float(rng.normal() + 2 * y), float(rng.normal())) for i in range(400) for y in [rng.integers(2)]]
    table = model_checks.deal_folds(spark.createDataFrame(rows, "animal string, label double, x double, z double"), "animal")
    models = {"plain": LogisticRegression(), "blind": LogisticRegression(regParam=1e6, elasticNetParam=1.0)}
    got = model_checks.compare_on_folds(table, ["x", "z"], models, scratch_dir).collect()
    assert len(got) == 10 and all(r.best == (r.model == "plain") for r in got)
    assert all((r.n_animals, r.n_rows) == (2, 80) for r in got)
    assert all(r.auc > 0.8 and r.accuracy > 0.7 if r.model == "plain" else r.auc == 0.5 for r in got)


def test_folds_without_rows_or_with_one_label(spark, scratch_dir):
    rows = [("rat1", 1.0, 0.5), ("rat2", 1.0, 0.1)]
    table = model_checks.deal_folds(spark.createDataFrame(rows, "animal string, label double, x double"), "animal")
    got = {r.fold: r for r in model_checks.compare_on_folds(table, ["x"], {"plain": LogisticRegression()}, scratch_dir + "/two").collect()}
    assert len(got) == 5 and got[1].accuracy == got[2].accuracy == 1.0 and got[1].auc is None
    assert (got[4].n_animals, got[4].n_rows, got[4].accuracy, got[4].best) == (0, 0, None, False)
    none = model_checks.compare_on_folds(table.limit(0), ["x"], {"plain": LogisticRegression()}, scratch_dir + "/none").collect()
    assert [(r.n_rows, r.auc, r.best) for r in none] == [(0, None, False)] * 5


def test_diagnoses_do_not_depend_on_units(spark):
    samples = nuclei.pca_input(spark, sf_dir("sf0.1"))
    got = {r.id: r for r in nuclei.classify_by_components(samples, NUCLEUS_COLUMNS).collect()}
    assert 0.2 < len(got) / samples.count() < 0.4 and len({r.n_components for r in got.values()}) == 1
    assert np.mean([r.predicted == r.diagnosis for r in got.values()]) > 0.75
    scaled = samples.withColumns({"area_mean": F.col("area_mean") * 1000, "symmetry_se": F.col("symmetry_se") / 64})
    again = {r.id: r.p_malignant for r in nuclei.classify_by_components(scaled, NUCLEUS_COLUMNS).collect()}
    assert again == pytest.approx({i: r.p_malignant for i, r in got.items()}, abs=1e-6)
    few = nuclei.classify_by_components(samples.limit(0), NUCLEUS_COLUMNS)
    assert few.columns == ["id", "diagnosis", "predicted", "p_malignant", "n_components"] and few.count() == 0
