"""Correlation principal component analysis.

The correlation matrix is aggregated on the executors (MLlib's ``Correlation``, a
tree-aggregated Gramian of mean-centred rows); only that features x features matrix and the
per-column means and deviations reach the driver, where it is decomposed. Scores are then
column expressions with literal coefficients, so scoring any number of rows is a narrow
projection inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType


@dataclass
class CorrelationPCA:
    columns: list[str]
    eigenvalues: np.ndarray       # descending
    vectors: np.ndarray           # columns are unit eigenvectors, matching eigenvalues
    means: np.ndarray
    sd_pop: np.ndarray
    n: int

    # -- tables -----------------------------------------------------------------------------
    def variance(self, spark: SparkSession) -> DataFrame:
        """component, eigenvalue, sd, share, cum_share."""
        p = len(self.columns)
        lam = self.eigenvalues
        share = lam / p
        cum = np.cumsum(share)
        rows = [(k + 1, float(lam[k]), float(np.sqrt(max(lam[k], 0.0))), float(share[k]), float(cum[k]))
                for k in range(len(lam))]
        schema = StructType([StructField("component", IntegerType()), StructField("eigenvalue", DoubleType()),
                             StructField("sd", DoubleType()), StructField("share", DoubleType()),
                             StructField("cum_share", DoubleType())])
        return spark.createDataFrame(rows, schema)

    def loadings(self, spark: SparkSession) -> DataFrame:
        rows = [(c, k + 1, float(self.vectors[i, k])) for i, c in enumerate(self.columns)
                for k in range(len(self.eigenvalues))]
        schema = StructType([StructField("variable", StringType()), StructField("component", IntegerType()),
                             StructField("loading", DoubleType())])
        return spark.createDataFrame(rows, schema)

    def coords(self) -> np.ndarray:
        """Variable coordinates: correlation of each variable with each component."""
        return self.vectors * np.sqrt(np.clip(self.eigenvalues, 0.0, None))[None, :]

    def score_columns(self, k: int, prefix: str = "pc") -> list[Column]:
        """Projection of standardised (population sd) rows on the first ``k`` components."""
        out = []
        for j in range(k):
            if j >= len(self.eigenvalues):
                out.append(F.lit(None).cast("double").alias(f"{prefix}{j + 1}"))
                continue
            terms = None
            for i, c in enumerate(self.columns):
                coef = float(self.vectors[i, j] / self.sd_pop[i]) if self.sd_pop[i] > 0 else 0.0
                t = (F.col(c) - F.lit(float(self.means[i]))) * F.lit(coef)
                terms = t if terms is None else terms + t
            out.append(terms.alias(f"{prefix}{j + 1}"))
        return out


def fit_correlation_pca(df: DataFrame, cols: list[str], sign_col: str | None = None) -> CorrelationPCA:
    """Fit on complete rows of ``df``. Eigenvectors are signed so the ``sign_col`` entry is >= 0.

    With fewer than two rows there is no correlation matrix: the model has no components and
    every table it produces is empty.
    """
    d = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    stats = d.agg(F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                  *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).head()
    means = np.array([stats[f"m{i}"] or 0.0 for i in range(len(cols))], dtype=float)
    sds = np.array([stats[f"s{i}"] or 0.0 for i in range(len(cols))], dtype=float)
    if stats["_n"] < 2:
        return CorrelationPCA(cols, np.zeros(0), np.zeros((len(cols), 0)), means, sds, int(stats["_n"]))
    vec = VectorAssembler(inputCols=cols, outputCol="_features", handleInvalid="skip").transform(d)
    corr = np.array(Correlation.corr(vec, "_features", "pearson").head()[0].toArray())
    lam, vecs = np.linalg.eigh(corr)
    order = np.argsort(lam)[::-1]
    lam, vecs = lam[order], vecs[:, order]
    si = cols.index(sign_col) if sign_col else 0
    for k in range(vecs.shape[1]):
        if vecs[si, k] < 0:
            vecs[:, k] = -vecs[:, k]
    return CorrelationPCA(cols, lam, vecs, means, sds, int(stats["_n"]))


def cos2_table(spark: SparkSession, model: CorrelationPCA, axes=(1, 2)) -> DataFrame:
    """variable, coord_a, ..., cos2_a, ..., cos2_<axes joined> for the chosen axes."""
    c = model.coords()
    rows, fields = [], [StructField("variable", StringType())]
    for a in axes:
        fields.append(StructField(f"coord_{a}", DoubleType()))
    for a in axes:
        fields.append(StructField(f"cos2_{a}", DoubleType()))
    fields.append(StructField("cos2_" + "".join(str(a) for a in axes), DoubleType()))
    if len(model.eigenvalues) < max(axes):
        return spark.createDataFrame([], StructType(fields))
    for i, v in enumerate(model.columns):
        coords = [float(c[i, a - 1]) for a in axes]
        cos2 = [x * x for x in coords]
        rows.append((v, *coords, *cos2, float(sum(cos2))))
    return spark.createDataFrame(rows, StructType(fields))


def contrib_table(spark: SparkSession, model: CorrelationPCA, axes=(1, 2)) -> DataFrame:
    """variable, contrib_a (per axis) and contrib over all listed axes, in percent."""
    c2 = model.coords() ** 2
    lam = model.eigenvalues
    fields = [StructField("variable", StringType())] + [StructField(f"contrib_{a}", DoubleType()) for a in axes]
    fields.append(StructField("contrib_" + "".join(str(a) for a in axes), DoubleType()))
    rows = []
    idx = [a - 1 for a in axes]
    if len(lam) < max(axes):
        return spark.createDataFrame([], StructType(fields))
    for i, v in enumerate(model.columns):
        per = [float(100 * c2[i, a] / lam[a]) for a in idx]
        joint = float(100 * c2[i, idx].sum() / lam[idx].sum())
        rows.append((v, *per, joint))
    return spark.createDataFrame(rows, StructType(fields))
