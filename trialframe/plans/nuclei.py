"""Principal component analysis of the cell-nucleus measurement table.

Rows stay on the executors: fitting aggregates a 30 x 30 correlation matrix, and scores
are column expressions. The PCA jobs use distinct rows with every measurement present.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialframe.operators import aggregates as A
from trialframe.operators.classify import logistic_pipeline, score, seeded_split
from trialframe.operators.pca import contrib_table, cos2_table, fit_correlation_pca
from trialframe.session import shared_dir
from trialframe.sources.tables import NUCLEUS_COLUMNS, complete_rows, nuclei

SIGN_COLUMN = "radius_mean"
SEED = 1234


def pca_input(spark: SparkSession, base_dir: str) -> DataFrame:
    return complete_rows(nuclei(spark, base_dir), NUCLEUS_COLUMNS)


def fit(spark: SparkSession, base_dir: str):
    return fit_correlation_pca(pca_input(spark, base_dir), NUCLEUS_COLUMNS, sign_col=SIGN_COLUMN)


def nuclei_pca_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eigenvalue, sd, share and cumulative share per principal component."""
    return fit(spark, base_dir).variance(spark)


def nuclei_pca_select(spark: SparkSession, base_dir: str, threshold: float = 0.9) -> DataFrame:
    """Fewest components whose cumulative variance share reaches ``threshold``."""
    v = fit(spark, base_dir).variance(spark)
    hit = v.filter(F.col("cum_share") >= threshold).agg(F.min("component").alias("k"))
    return (hit.join(v, F.col("k") == F.col("component"))
            .select(F.lit(threshold).alias("threshold"), F.col("k").cast("int").alias("k"), "cum_share"))


def nuclei_pca_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coordinates of every complete sample on the first two components, with its diagnosis."""
    model = fit(spark, base_dir)
    return pca_input(spark, base_dir).select("id", "diagnosis", *model.score_columns(2))


def nuclei_pca_loadings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eigenvector entry per measurement and component."""
    return fit(spark, base_dir).loadings(spark)


def nuclei_pca_cos2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variable coordinates and cos2 on components 1 and 2."""
    return cos2_table(spark, fit(spark, base_dir), (1, 2))


def nuclei_pca_contrib(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percentage contribution of each measurement to components 1, 2 and 1-2 together."""
    return contrib_table(spark, fit(spark, base_dir), (1, 2))


def top_contributing_variables(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` measurements contributing most to components 1-2 (ties by name)."""
    c = nuclei_pca_contrib(spark, base_dir)
    w = Window.orderBy(F.desc("contrib_12"), F.asc("variable"))
    # 30 variables: the window runs over the small contribution table only.
    return (c.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select(F.col("rank").cast("int"), "variable", "contrib_12"))


def classify_by_components(samples: DataFrame, columns: list[str], threshold: float = 0.9, seed: int = SEED) -> DataFrame:
    """Held-out samples with the probability of 'M' from a logistic model on principal components.

    70% of the ids train: they alone give means, deviations, components and coefficients. The fewest components that
    explain ``threshold`` of the variance are used. Samples split by id, so a change of unit moves none. Predictions are
    null where fewer than two training samples have a diagnosis.
    """
    split = seeded_split(samples, ["id"], seed)
    train = split.filter((F.col("split") == "train") & F.col("diagnosis").isin("B", "M"))
    test = split.filter("split = 'test'")
    model = fit_correlation_pca(train, columns, sign_col=columns[0])
    if not len(model.eigenvalues):
        return test.select("id", "diagnosis", F.lit(None).cast("string").alias("predicted"), F.lit(None).cast("double").alias("p_malignant"),
                           F.lit(0).alias("n_components"))
    share = np.cumsum(model.eigenvalues) / model.eigenvalues.sum()
    k = min(int(np.searchsorted(share, threshold - 1e-12)) + 1, len(share))
    names = [f"pc{i + 1}" for i in range(k)]
    # The fit passes over its rows many times; they are projected once.
    shared_dir(samples.sparkSession)
    placed = split.select("id", "diagnosis", "split", *model.score_columns(k)).checkpoint()
    fitted = logistic_pipeline(names, ["B", "M"], "diagnosis").fit(placed.filter((F.col("split") == "train") & F.col("diagnosis").isin("B", "M")))
    scored = score(fitted, placed.filter("split = 'test'"), ["id", "diagnosis"])
    return scored.select("id", "diagnosis", F.when(F.col("probability") > 0.5, "M").otherwise("B").alias("predicted"),
                         F.col("probability").alias("p_malignant"), F.lit(k).alias("n_components"))


def diagnosis_from_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Malignant or benign, told from principal components of the thirty correlated measurements, for samples held out."""
    return classify_by_components(pca_input(spark, base_dir), NUCLEUS_COLUMNS)


def nuclei_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct sample and measurement, nulls kept."""
    return nuclei(spark, base_dir).unpivot(["id", "diagnosis"], NUCLEUS_COLUMNS, "variable", "value")


NUCLEI_LONG_SQL = """
WITH v AS (SELECT DISTINCT * FROM nuclei)
SELECT id, diagnosis, variable, value
FROM v UNPIVOT INCLUDE NULLS (value FOR variable IN (""" + ", ".join(NUCLEUS_COLUMNS) + """))
"""


def nuclei_corr_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairwise-deletion Pearson matrix of the 30 measurements (900 rows)."""
    return A.corr_matrix(nuclei(spark, base_dir), NUCLEUS_COLUMNS)


def _corr_sql() -> str:
    sel = []
    for x in NUCLEUS_COLUMNS:
        for y in NUCLEUS_COLUMNS:
            r = (f"CASE WHEN regr_sxx({y}, {x}) * regr_syy({y}, {x}) > 0 THEN "
                 f"{'1.0' if x == y else f'regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x}))'} END")
            sel.append(f"SELECT '{x}' AS x, '{y}' AS y, regr_count({y}, {x})::BIGINT AS n, {r} AS corr FROM v")
    return "WITH v AS (SELECT DISTINCT * FROM nuclei)\n" + "\nUNION ALL\n".join(sel)


NUCLEI_CORR_MATRIX_SQL = _corr_sql()
