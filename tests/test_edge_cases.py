"""Edge cases with answers worked out by hand: tiny groups, perfect fits, single classes, and ranks in any plan."""

import numpy as np
import pytest
from trialframe.operators import classify, inference, normality
from trialframe.operators.lda import fit_lda
from trialframe.plans import cohort


def test_normality_of_tiny_groups(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("b", 2.0), ("c", 1.0), ("c", 2.0), ("c", 4.0)], "g string, x double")
    got = {r.g: (r.n, r.w) for r in normality.shapiro_wilk(df, "x", "g").collect()}
    assert got["a"] == (1, None) and got["b"] == (2, None) and got["c"][1] == pytest.approx(0.9642857, abs=1e-5)


def test_perfect_correlation_has_a_point_interval(spark):
    df = spark.createDataFrame([(float(i), 2.0 * i) for i in range(6)], "x double, y double")
    r = inference.pearson_test(df, "x", "y").first()
    assert (r.r, r.ci_low, r.ci_high) == (1.0, 1.0, 1.0)


def test_regression_on_a_constant_gives_one_row(spark):
    r = cohort.ols_summary(spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "x double, y double"), "y", "x").collect()
    assert len(r) == 1 and r[0].slope is None and r[0].n == 3


def test_one_class_discriminant(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 4.0)], "label string, x double")
    model = fit_lda(df, "label", ["x"])
    assert model.classes == ["a"] and model.priors.tolist() == [1.0]


@pytest.mark.parametrize("n, n_train", [(1, 1), (3, 2), (10, 7), (16, 11)])
def test_whole_groups_meet_the_training_share(spark, n, n_train):
    names = [None, *(f"rat{i}" for i in range(1, n))]
    rows = spark.createDataFrame([(g, k) for g in names for k in range(5)], "animal string, k long")
    split = classify.split_groups(rows, "animal", 1234)
    sides = {(r.animal, r.split) for r in split.collect()}
    assert split.count() == 5 * n and len(sides) == n
    assert sum(side == "train" for _, side in sides) == n_train
    assert sides == {(r.animal, r.split) for r in classify.split_groups(rows.repartition(3), "animal", 1234).collect()}
