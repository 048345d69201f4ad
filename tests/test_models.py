"""Forests with known bootstrap samples, and quality tables with answers worked out by hand."""

import math

import numpy as np
import pytest

from trialframe.operators import metrics


def votes_by_tree(model, row):
    return [int(tree.predict(row["features"])) for m in model.models for tree in m.trees]


def test_two_class_quality(spark):
    r = metrics.binary_quality(spark.createDataFrame([(3, 2, 4, 1)], "tp long, fp long, tn long, fn long")).first()
    assert (r.accuracy, r.sensitivity, r.ppv, r.nir) == pytest.approx((0.7, 0.75, 0.6, 0.6)) and r.kappa == pytest.approx(0.4)
    # Differences of 2 and 1: (|2 - 1| - 1)^2 / 3 = 0.
    assert r.mcnemar_p == pytest.approx(1.0)
    # At least 7 of 10 correct when each is correct with probability 0.6.
    assert r.nir_p == pytest.approx(sum(math.comb(10, k) * 0.6**k * 0.4 ** (10 - k) for k in range(7, 11)))


def test_roc_points_per_group(spark):
    df = spark.createDataFrame([("m", 0.9, "y"), ("m", 0.5, "y"), ("m", 0.5, "n"), ("m", 0.1, "n"), ("e", 0.3, "n")], "g string, s double, l string")
    got = {(r.g, r.threshold): (r.tp, r.fp, r.tpr, r.fpr) for r in metrics.roc_points(df, "s", "l", "y", ["g"]).collect()}
    assert got == {("m", None): (0, 0, 0.0, 0.0), ("m", 0.9): (1, 0, 0.5, 0.0), ("m", 0.5): (2, 1, 1.0, 0.5), ("m", 0.1): (2, 2, 1.0, 1.0),
                   ("e", None): (0, 0, None, 0.0), ("e", 0.3): (0, 1, None, 1.0)}
