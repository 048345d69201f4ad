"""Linear discriminant analysis as an estimator over Spark aggregates.

Fitting is one grouped aggregate per class (count, means and the within-class sample
co-variances of every predictor pair, all merge-able partial aggregates); the pooled
covariance is assembled from them on the driver, which only ever holds
classes x predictors^2 numbers. Scores, posteriors and discriminant coordinates are column
expressions with literal coefficients, evaluated inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType


@dataclass
class LDAModel:
    label: str
    predictors: list[str]
    classes: list            # sorted class values
    priors: np.ndarray       # [K]
    means: np.ndarray        # [K, p]
    pooled: np.ndarray       # [p, p]
    coef: np.ndarray         # [K, p] = S^-1 mu_k
    const: np.ndarray        # [K]

    def score_columns(self, prefix: str = "_score") -> list[Column]:
        cols = []
        for k in range(len(self.classes)):
            e = F.lit(float(self.const[k]))
            for j, c in enumerate(self.predictors):
                e = e + F.col(c).cast("double") * F.lit(float(self.coef[k, j]))
            cols.append(e.alias(f"{prefix}{k}"))
        return cols

    def posterior_frame(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """keep..., _post0.._postK-1 (softmax of scores) and predicted (largest posterior, ties to the smaller class)."""
        K = len(self.classes)
        s = df.select(*keep, *self.score_columns())
        mx = F.greatest(*[F.col(f"_score{k}") for k in range(K)]) if K > 1 else F.col("_score0")
        s = s.withColumn("_mx", mx)
        exps = [F.exp(F.col(f"_score{k}") - F.col("_mx")) for k in range(K)]
        total = exps[0]
        for e in exps[1:]:
            total = total + e
        s = s.select(*keep, *[(exps[k] / total).alias(f"_post{k}") for k in range(K)],
                     *[F.col(f"_score{k}") for k in range(K)])
        # Largest score wins; scanning classes in descending order lets the smaller class win a tie.
        def lit(c):
            return F.lit(float(c)) if isinstance(c, (int, float)) else F.lit(c)
        pred = lit(self.classes[K - 1])
        best = F.col(f"_score{K - 1}")
        for k in range(K - 2, -1, -1):
            better = F.col(f"_score{k}") >= best
            pred = F.when(better, lit(self.classes[k])).otherwise(pred)
            best = F.when(better, F.col(f"_score{k}")).otherwise(best)
        return s.withColumn("predicted", pred)

    def axes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(eigenvalues, axes [p, r], centre m) of B a = lambda S a with a' S a = 1, r = min(K - 1, p)."""
        m = self.priors @ self.means
        d = self.means - m
        B = (d.T * self.priors) @ d
        L = np.linalg.cholesky(self.pooled)
        Li = np.linalg.inv(L)
        C = Li @ B @ Li.T
        lam, U = np.linalg.eigh((C + C.T) / 2)
        order = np.argsort(lam)[::-1]
        r = min(len(self.classes) - 1, len(self.predictors))
        lam, U = lam[order][:r], U[:, order][:, :r]
        A = Li.T @ U
        for j in range(A.shape[1]):
            if A[0, j] < 0:
                A[:, j] = -A[:, j]
        return lam, A, m

    def projection_columns(self, n_out: int = 3, prefix: str = "ld") -> list[Column]:
        lam, A, m = self.axes()
        cols = []
        for j in range(n_out):
            if j < A.shape[1]:
                e = F.lit(0.0)
                for i, c in enumerate(self.predictors):
                    e = e + (F.col(c).cast("double") - F.lit(float(m[i]))) * F.lit(float(A[i, j]))
                cols.append(e.alias(f"{prefix}{j + 1}"))
            else:
                cols.append(F.lit(None).cast("double").alias(f"{prefix}{j + 1}"))
        return cols

    def axes_table(self, spark: SparkSession) -> DataFrame:
        """Weight of every predictor on every discriminant axis, and the share of the between-class variance along it."""
        lam, A, _ = self.axes()
        shares = np.clip(lam, 0, None) / (np.clip(lam, 0, None).sum() or np.nan)
        rows = [(j + 1, p, float(A[i, j]), None if np.isnan(shares[j]) else float(shares[j]))
                for j in range(A.shape[1]) for i, p in enumerate(self.predictors)]
        return spark.createDataFrame(rows, "axis int, predictor string, coef double, share double")

    def fit_table(self, spark: SparkSession) -> DataFrame:
        label_type = DoubleType() if all(isinstance(c, (int, float)) for c in self.classes) else StringType()
        rows = [(float(c) if label_type == DoubleType() else c, p, float(self.means[k, j]), float(self.coef[k, j]),
                 float(self.priors[k]), float(self.const[k]))
                for k, c in enumerate(self.classes) for j, p in enumerate(self.predictors)]
        schema = StructType([StructField(self.label, label_type), StructField("predictor", StringType()),
                             StructField("class_mean", DoubleType()), StructField("coef", DoubleType()),
                             StructField("prior", DoubleType()), StructField("const", DoubleType())])
        return spark.createDataFrame(rows, schema)


def fit_lda(df: DataFrame, label: str, predictors: list[str]) -> LDAModel:
    """Fit on rows with a label; fails when the pooled covariance is singular."""
    p = len(predictors)
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.avg(F.col(c).cast("double")).alias(f"_m{i}") for i, c in enumerate(predictors)]
    for i in range(p):
        for j in range(i, p):
            aggs.append(F.covar_samp(F.col(predictors[i]).cast("double"),
                                     F.col(predictors[j]).cast("double")).alias(f"_c{i}_{j}"))
    rows = df.filter(F.col(label).isNotNull()).groupBy(label).agg(*aggs).orderBy(label).collect()
    if not rows:
        raise ValueError("discriminant analysis needs labelled rows")
    classes = [r[label] for r in rows]
    n = np.array([r["_n"] for r in rows], dtype=float)
    means = np.array([[r[f"_m{i}"] for i in range(p)] for r in rows], dtype=float)
    S = np.zeros((p, p))
    for k, r in enumerate(rows):
        if n[k] < 2:
            continue
        for i in range(p):
            for j in range(i, p):
                v = (n[k] - 1) * (r[f"_c{i}_{j}"] or 0.0)
                S[i, j] += v
                if i != j:
                    S[j, i] += v
    dof = n.sum() - len(classes)
    if dof <= 0:
        raise ValueError("discriminant analysis needs more rows than classes")
    S /= dof
    if np.linalg.matrix_rank(S) < p or np.linalg.cond(S) > 1e14:
        raise ValueError("pooled covariance is singular: a predictor is constant or collinear within classes")
    Si = np.linalg.inv(S)
    priors = n / n.sum()
    coef = means @ Si.T
    const = -0.5 * np.einsum("kp,kp->k", coef, means) + np.log(priors)
    return LDAModel(label, list(predictors), classes, priors, means, S, coef, const)
