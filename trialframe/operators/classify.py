"""Classifier building blocks: label indexing, seeded splits, logistic pipelines.

Splits are a pure function of a seed and a key (a hash threshold), so they do not depend
on partitioning, row order or retries, unlike ``randomSplit`` on unsorted input.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_SPACE = float(1 << 31)


def unit_hash(seed: int, *cols: Column | str) -> Column:
    """A value in [0, 1) determined by the seed and the given columns (nulls included)."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(1 << 31)).cast("double") / HASH_SPACE


def seeded_split(df: DataFrame, key_cols: list[str], seed: int, train_share: float = 0.7,
                 name: str = "split") -> DataFrame:
    """Adds ``name`` = 'train' with probability ``train_share`` per distinct key, else 'test'."""
    return df.withColumn(name, F.when(unit_hash(seed, *key_cols) < train_share, "train").otherwise("test"))


def split_groups(df: DataFrame, group: str, seed: int, train_share: float = 0.7, name: str = "split") -> DataFrame:
    """Adds ``name`` = 'train' for ``train_share`` of the groups (rounded), else 'test'; no group is on both sides.

    Groups are taken in an order hashed from the seed, so few groups still meet the share. Rows
    without a group form one. Only the list of distinct groups is ranked.
    """
    w = Window.orderBy(unit_hash(seed, group), group)
    n_train = F.round(F.count(F.lit(1)).over(Window.partitionBy(F.lit(0))) * train_share)
    side = F.when(F.row_number().over(w) <= n_train, "train").otherwise("test")
    ranked = df.select(group).distinct().select(F.col(group).alias("_group"), side.alias(name))
    return df.join(ranked, F.col(group).eqNullSafe(F.col("_group")), "left").drop("_group")


def label_order(df: DataFrame, col: str) -> DataFrame:
    """Class labels numbered by descending frequency, ties alphabetical: (col, n_rows, label)."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    # One row per class: the ordering window runs over the class list, not the data.
    w = Window.orderBy(F.desc("n_rows"), F.asc(col))
    return counts.withColumn("label", (F.row_number().over(w) - 1).cast("double"))


def label_sql(col: str, classes: list[str], out: str = "label") -> str:
    """SQL that maps class names to 0.0, 1.0, ... in the given order (null for others)."""
    cases = " ".join(f"WHEN `{col}` = '{c.replace(chr(39), chr(39) * 2)}' THEN CAST({float(i)} AS DOUBLE)"
                     for i, c in enumerate(classes))
    return f"SELECT *, CAST(CASE {cases} END AS DOUBLE) AS `{out}` FROM __THIS__"


def logistic_pipeline(features: list[str], classes: list[str], label_col: str = "cue",
                      max_iter: int = 100, tol: float = 1e-6) -> Pipeline:
    """Label mapping, feature assembly and an unpenalised logistic regression with intercept."""
    return Pipeline(stages=[
        SQLTransformer(statement=label_sql(label_col, classes)),
        VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.0, elasticNetParam=0.0,
                           maxIter=max_iter, tol=tol, fitIntercept=True, threshold=0.5),
    ])


def score(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """keep..., label, prediction and the probability of class 1.0."""
    out = model.transform(df)
    return out.select(*keep, "label", "prediction", vector_to_array("probability")[1].alias("probability"))


def logistic_coefficients(model: PipelineModel, features: list[str], spark) -> DataFrame:
    lr = model.stages[-1]
    rows = [("intercept", float(lr.intercept))] + [(f, float(c)) for f, c in zip(features, lr.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double")
