"""Checks before a cue model is trusted: which kind of model suits unseen animals, and whether new trials look like the archive."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.classification import GBTClassifier, LinearSVC, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialframe.bands import FEATURES
from trialframe.operators.classify import unit_hash
from trialframe.operators.metrics import roc_auc
from trialframe.operators.ordering import running_sums
from trialframe.plans.cues import SEED, animal_of, feature_rows, split_clean
from trialframe.plans.recordings import CUES, trial_features
from trialframe.session import run_folder, shared_dir

FOLDS = 5


def candidate_models(seed: int = SEED) -> dict:
    """The kinds of classifier to compare, each with the settings it would go live with."""
    return {
        "logistic": LogisticRegression(regParam=0.0, maxIter=100, tol=1e-6),
        "forest": RandomForestClassifier(numTrees=100, maxDepth=6, seed=seed),
        "boosted": GBTClassifier(maxIter=30, maxDepth=3, stepSize=0.2, seed=seed),
        "svm": LinearSVC(regParam=0.01, maxIter=100),
    }


def deal_folds(rows: DataFrame, group: str, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Adds ``fold`` (from 1); whole groups share one, and the number of groups differs by at most one between folds.

    Only the list of distinct groups is ranked. Rows without a group form one.
    """
    rank = F.row_number().over(Window.orderBy(unit_hash(seed, group), group))
    dealt = rows.select(group).distinct().select(F.col(group).alias("_group"), ((rank - 1) % folds + 1).alias("fold"))
    return rows.join(dealt, F.col(group).eqNullSafe(F.col("_group"))).drop("_group")


def compare_on_folds(rows: DataFrame, features: list[str], models: dict, out_dir: str, folds: int = FOLDS, at_once: int = 5) -> DataFrame:
    """Accuracy and AUC of every model on every fold after fitting on the others.

    ``rows`` holds ``fold``, ``animal``, ``label`` (0.0 or 1.0) and the features. The rows and each fold's scores are
    written under ``out_dir``, so no model is fitted or applied twice; ``at_once`` fits share the cluster. Where the other folds hold one label only, that
    label is predicted; where they are empty, nothing is.
    """
    spark = rows.sparkSession
    ready = VectorAssembler(inputCols=features, outputCol="features").transform(rows).select("fold", "animal", "label", "features")
    ready.write.mode("overwrite").parquet(f"{out_dir}/rows")
    ready = spark.read.parquet(f"{out_dir}/rows")
    held = {(r.fold, r.label) for r in ready.select("fold", "label").distinct().collect()}  # at most two per fold

    def write_scores(task: tuple[str, int]) -> None:
        name, fold = task
        test = ready.filter(F.col("fold") == fold)
        labels = {label for f, label in held if f != fold}
        if len(labels) == 2:
            fitted = models[name].fit(ready.filter(F.col("fold") != fold))
            scored = fitted.transform(test).select("label", "prediction", vector_to_array("rawPrediction")[1].alias("score"))
        else:
            scored = test.select("label", F.lit(min(labels, default=None)).cast("double").alias("prediction"),
                                 F.lit(0.0 if labels else None).cast("double").alias("score"))
        scored.write.mode("overwrite").parquet(f"{out_dir}/scores/model={name}/fold={fold}")

    with ThreadPool(at_once) as pool:
        pool.map(inheritable_thread_target(spark)(write_scores), [(name, fold) for name in models for fold in sorted({f for f, _ in held})], 1)
    grid = spark.createDataFrame([(m, f) for m in models for f in range(1, folds + 1)], "model string, fold int")
    sizes = ready.groupBy("fold").agg(F.count_distinct(F.struct("animal")).alias("n_animals"), F.count(F.lit(1)).alias("n_rows"))
    table = grid.join(sizes, "fold", "left").fillna(0, ["n_animals", "n_rows"])
    if held:
        scores = spark.read.schema("label double, prediction double, score double, model string, fold int").parquet(f"{out_dir}/scores")
        right = scores.groupBy("model", "fold").agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
        area = roc_auc(scores, "score", "label", 1.0, ["model", "fold"]).select("model", "fold", "auc")
        table = table.join(right, ["model", "fold"], "left").join(area, ["model", "fold"], "left")
    else:
        table = table.withColumns({"accuracy": F.lit(None).cast("double"), "auc": F.lit(None).cast("double")})
    # One row per model and fold from here on.
    table = table.withColumn("_mean", F.avg("auc").over(Window.partitionBy("model")))
    top = F.first("model").over(Window.orderBy(F.desc_nulls_last("_mean"), "model"))
    return table.select("model", "fold", "n_animals", "n_rows", "accuracy", "auc",
                        ((F.col("model") == top) & F.col("_mean").isNotNull()).alias("best"))


def choose_cue_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which kind of model tells the cues apart best in animals it has never seen: four kinds, cross-validated over animals."""
    clean, _ = split_clean(feature_rows(spark, base_dir).withColumn("animal", animal_of()))
    rows = clean.filter(F.col("cue").isin(*CUES)).withColumn("label", (F.col("cue") == "coke").cast("double"))
    return compare_on_folds(deal_folds(rows, "animal"), FEATURES, candidate_models(), run_folder(spark, "cue_model_choice"))


def compare_distributions(archive: DataFrame, recorded: DataFrame, features: list[str], group: str, groups: tuple[str, ...]) -> DataFrame:
    """Counts, means and the largest gap between cumulative shares of two tables, per feature and group.

    Every feature and listed group has a row. ``distance`` (the two-sample Kolmogorov-Smirnov statistic) is null where a
    side has no values. Nulls and NaN don't count. Equal values are counted ahead of the ordering, and no task holds the
    values of a whole feature.
    """
    spark = archive.sparkSession
    shared_dir(spark)
    sides = [t.select(group, *[F.col(c).cast("double").alias(c) for c in features]).withColumn("_new", F.lit(new))
             for t, new in ((archive, False), (recorded, True))]
    values = sides[0].unionByName(sides[1]).unpivot([group, "_new"], features, "feature", "value")
    values = values.filter(F.col("value").isNotNull() & ~F.isnan("value") & F.col(group).isin(*groups))
    by = ["feature", group]
    # Read several times below, so that signals are not transformed again.
    counts = values.groupBy(*by, "value").agg(F.count_if(~F.col("_new")).alias("old"), F.count_if("_new").alias("new")).checkpoint()

    def mean(side):
        return F.try_divide(F.sum(F.when(F.col(side) > 0, F.col("value") * F.col(side))), F.sum(side))
    sums = counts.groupBy(*by).agg(F.sum("old").alias("n_archive"), F.sum("new").alias("n_recorded"),
                                   mean("old").alias("mean_archive"), mean("new").alias("mean_recorded"))
    gap = F.abs(F.try_divide("cum_old", "total_old") - F.try_divide("cum_new", "total_new"))
    gaps = running_sums(counts, by, "value", ["old", "new"]).groupBy(*by).agg(F.max(gap).alias("distance"))
    grid = spark.createDataFrame([(f, g) for f in features for g in groups], f"feature string, {group} string")
    return (grid.join(sums, by, "left").join(gaps, by, "left").fillna(0, ["n_archive", "n_recorded"])
            .select(*by, "n_archive", "n_recorded", "mean_archive", "mean_recorded", "distance"))


def recorded_feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Do newly recorded trials still look like the archive that the cue model learned from? One row per feature and cue."""
    return compare_distributions(feature_rows(spark, base_dir), trial_features(spark, base_dir, ("power", "ispc", "pac")), FEATURES, "cue", CUES)
