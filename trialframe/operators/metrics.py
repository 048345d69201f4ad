"""Evaluation of predictions: confusion counts, per-class reports, ROC curves and AUC.

These take any table of labels and predictions or scores. Counts are single aggregates;
the ROC curve counts rows per distinct score first and takes running sums over the
distinct scores only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialframe.functions import distributions as D


def confusion_ratio_columns() -> list[Column]:
    n = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    sens = F.try_divide(F.col("tp"), F.col("tp") + F.col("fn"))
    spec = F.try_divide(F.col("tn"), F.col("tn") + F.col("fp"))
    return [n.cast("bigint").alias("n"), F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn"),
            F.try_divide(F.col("tp") + F.col("tn"), n.cast("double")).alias("accuracy"),
            ((sens + spec) / 2).alias("auc_hard")]


def confusion_counts(df: DataFrame, pred: str = "prediction", label: str = "label", positive: float = 1.0,
                     by: list[str] | None = None) -> DataFrame:
    """tp, fp, tn, fn (bigint) in one aggregate; rows with a null label are ignored."""
    p, y = F.col(pred), F.col(label)
    aggs = [F.count_if((p == positive) & (y == positive)).cast("bigint").alias("tp"),
            F.count_if((p == positive) & (y != positive)).cast("bigint").alias("fp"),
            F.count_if((p != positive) & (y != positive)).cast("bigint").alias("tn"),
            F.count_if((p != positive) & (y == positive)).cast("bigint").alias("fn")]
    d = df.filter(y.isNotNull() & p.isNotNull())
    return d.groupBy(*by).agg(*aggs) if by else d.agg(*aggs)


def binary_confusion(df: DataFrame, pred: str = "prediction", label: str = "label", positive: float = 1.0,
                     by: list[str] | None = None) -> DataFrame:
    """Confusion counts with accuracy and the hard-label AUC (balanced accuracy); nulls where undefined."""
    c = confusion_counts(df, pred, label, positive, by)
    return c.select(*(by or []), *confusion_ratio_columns())


def _rates() -> dict[str, Column]:
    """One-vs-rest quality from columns tp, fp, fn and tn; null where a denominator is 0."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    sens, spec = F.try_divide(tp, tp + fn), F.try_divide(tn, tn + fp)
    return {"sensitivity": sens, "specificity": spec, "ppv": F.try_divide(tp, tp + fp), "npv": F.try_divide(tn, tn + fn),
            "prevalence": F.try_divide(tp + fn, n), "detection_rate": F.try_divide(tp, n),
            "detection_prevalence": F.try_divide(tp + fp, n), "balanced_accuracy": (sens + spec) / 2}


def _overall(df: DataFrame) -> DataFrame:
    """Adds accuracy with its exact 95% binomial interval, nir, nir_p and kappa.

    Reads the columns N, correct, largest (rows of the commonest class) and chance (the sum over
    classes of predicted times actual counts). nir_p is the probability of as many correct
    predictions if each were correct with the share of the commonest class.
    """
    n, right = F.col("N").cast("double"), F.col("correct")
    df = df.withColumns({"accuracy": F.try_divide(right, n), "nir": F.try_divide(F.col("largest"), n), "_pe": F.try_divide(F.col("chance"), n * n),
                         "_a_lo": right + 0.0, "_b_lo": n - right + 1, "_a_hi": right + 1.0, "_b_hi": n - right})
    return df.withColumns({
        "acc_low": F.when(right == 0, 0.0).otherwise(D.beta_quantile(0.025, "_a_lo", "_b_lo")),
        "acc_high": F.when(right == n, 1.0).otherwise(D.beta_quantile(0.975, "_a_hi", "_b_hi")),
        "nir_p": F.when(right == 0, 1.0).otherwise(D.regularized_beta("nir", "_a_lo", "_b_lo")),
        "kappa": F.try_divide(F.col("accuracy") - F.col("_pe"), 1 - F.col("_pe"))})


def class_quality(df: DataFrame, pred: str, label: str, by: list[str] | None = None) -> DataFrame:
    """Per class that occurs in ``label``: tp, fp, fn, tn, one-vs-rest rates, and the overall quality.

    The rows are aggregated once, into the confusion cells gathered on one row per group; every
    statistic is then a higher-order function over those cells.
    """
    by = list(by or [])
    p, y = F.col(pred), F.col(label)
    d = df.filter(p.isNotNull() & y.isNotNull()).select(*by, p.alias("_p"), y.alias("_y"))
    cells = (d.groupBy(*by, "_p", "_y").agg(F.count(F.lit(1)).alias("c")).groupBy(*by)
             .agg(F.collect_list(F.struct("_p", "_y", "c")).alias("cells")))

    def total(cond) -> Column:
        return F.aggregate(F.filter("cells", cond), F.lit(0).cast("long"), lambda acc, x: acc + x["c"])

    def predicted_times_actual(acc, k):
        return acc + total(lambda x: x["_p"] == k).cast("double") * total(lambda x: x["_y"] == k)
    classes = F.array_distinct(F.transform("cells", lambda x: x["_y"]))
    one = cells.select(
        *by, "cells", classes.alias("_classes"), total(lambda x: F.lit(True)).alias("N"),
        total(lambda x: x["_p"] == x["_y"]).alias("correct"),
        F.array_max(F.transform(classes, lambda k: total(lambda x: x["_y"] == k))).alias("largest"),
        F.aggregate(classes, F.lit(0.0), predicted_times_actual).alias("chance"))
    per = _overall(one).select("*", F.explode("_classes").alias(label))
    k = F.col(label)
    per = per.withColumns({"tp": total(lambda x: (x["_p"] == k) & (x["_y"] == k)), "fp": total(lambda x: (x["_p"] == k) & (x["_y"] != k)),
                           "fn": total(lambda x: (x["_p"] != k) & (x["_y"] == k)), "tn": total(lambda x: (x["_p"] != k) & (x["_y"] != k))})
    return per.withColumns(_rates())


def classification_report(df: DataFrame, pred: str, label: str) -> DataFrame:
    """Per class (one-vs-rest) sensitivity, specificity, predictive values, prevalence and detection
    rates; overall accuracy with an exact 95% binomial interval, no-information rate and kappa."""
    return class_quality(df, pred, label).select(label, *_rates(), "accuracy", "acc_low", "acc_high", "nir", "kappa")


def binary_quality(counts: DataFrame) -> DataFrame:
    """Rates, overall quality and McNemar's test (continuity-corrected) for rows of tp, fp, tn and fn."""
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    chance = (tp + fp).cast("double") * (tp + fn) + (tn + fn).cast("double") * (tn + fp)
    known = _overall(counts.withColumns({"N": tp + fp + tn + fn, "correct": tp + tn, "chance": chance,
                                         "largest": F.greatest(tp + fn, tn + fp)})).withColumns(_rates())
    z = F.try_divide(F.abs(fp - fn) - 1, F.sqrt(fp + fn))
    return known.withColumn("mcnemar_p", F.when(fp == fn, 1.0).otherwise(2 * D.normal_upper_tail(z)))


def roc_points(df: DataFrame, score: str, label: str, positive, by: list[str] | None = None) -> DataFrame:
    """by..., threshold, tp, fp, tpr and fpr per distinct score (ties form one step), plus a first point.

    tp and fp count the positives and negatives that score at least the threshold; the first point
    has a null threshold and none of them. Rates are null where a class is empty. Rows are counted
    per distinct score first; the running sums go over the distinct scores.
    """
    from trialframe.operators.ordering import running_sums
    by = list(by or [])
    d = df.filter(F.col(score).isNotNull() & F.col(label).isNotNull())
    is_pos = (F.col(label) == positive).cast("long")
    per = d.groupBy(*by, F.col(score).alias("threshold")).agg(F.sum(is_pos).alias("_p"), F.sum(1 - is_pos).alias("_n"))
    points = running_sums(per, by, "threshold", ["_p", "_n"], descending=True).select(
        *by, "threshold", F.col("cum__p").alias("tp"), F.col("cum__n").alias("fp"), F.col("total__p").alias("_p"), F.col("total__n").alias("_n"))
    start = d.groupBy(*by).agg(F.lit(None).cast("double").alias("threshold"), F.lit(0).cast("long").alias("tp"), F.lit(0).cast("long").alias("fp"),
                               F.sum(is_pos).alias("_p"), F.sum(1 - is_pos).alias("_n"))
    return start.unionByName(points).select(*by, "threshold", "tp", "fp", F.try_divide("tp", "_p").alias("tpr"), F.try_divide("fp", "_n").alias("fpr"))


def roc_curve(df: DataFrame, score: str, label: str, positive, by: list[str] | None = None) -> DataFrame:
    """by..., threshold, tpr and fpr of :func:`roc_points`; the first point is (null, 0, 0)."""
    first = F.col("threshold").isNull()
    return roc_points(df, score, label, positive, by).select(
        *(by or []), "threshold", *[F.when(first, 0.0).otherwise(F.col(c)).alias(c) for c in ("tpr", "fpr")])


def roc_auc(df: DataFrame, score: str, label: str, positive, by: list[str] | None = None) -> DataFrame:
    """Trapezoidal area under the ROC curve (ties as one step): by..., n_pos, n_neg, auc.

    Equals P(score_pos > score_neg) + P(tie) / 2; computed from per-score counts as
    sum(p_s * (negatives below s + n_s / 2)) / (P * N), with range-partitioned running sums.
    """
    from trialframe.operators.ordering import running_sums
    by = list(by or [])
    d = df.filter(F.col(score).isNotNull() & F.col(label).isNotNull())
    is_pos = (F.col(label) == positive).cast("long")
    per = d.groupBy(*by, F.col(score).alias("_s")).agg(F.sum(is_pos).alias("_p"), F.sum(1 - is_pos).alias("_n"))
    per = running_sums(per, by, "_s", ["_n"]).withColumn("_below", F.col("cum__n") - F.col("_n"))
    agg = per.groupBy(*by).agg(F.sum("_p").alias("n_pos"), F.sum("_n").alias("n_neg"),
                               F.sum(F.col("_p") * (F.col("_below") + F.col("_n") / 2.0)).alias("_u"))
    if not by:
        agg = d.sparkSession.range(1).select().join(agg, how="left")
    auc = F.try_divide(F.col("_u"), (F.col("n_pos") * F.col("n_neg")).cast("double"))
    return agg.select(*by, F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
                      F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
                      F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), auc).alias("auc"))
