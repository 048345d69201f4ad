"""Cue classification from the 66 trial features: labels, splits, logistic model, tests and PCA.

The feature table is deduplicated (exact repeats count once); rows missing any feature
are quarantined before fitting. The fitted pipeline is saved under the shared folder so
the same model scores batch rows and file streams.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.bands import DEFAULT, FEATURES
from trialframe.functions import distributions as D
from trialframe.operators import classify as C
from trialframe.operators import metrics as M
from trialframe.operators import summaries as S
from trialframe.operators.pca import fit_correlation_pca
from trialframe.session import run_folder
from trialframe.sources.files import write_sharded
from trialframe.sources.tables import complete_rows, read_table

SEED = 1234
STREAM_SHARDS = 50


def feature_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct rows of the feature table."""
    return read_table(spark, base_dir, "cue_features").select("trial_n", "cue", *FEATURES).distinct()


def animal_of(trial_n: str = "trial_n"):
    """The first '_'-separated token of the trial label that starts with 'rat'."""
    return F.try_element_at(F.filter(F.split(F.col(trial_n), "_"), lambda t: t.startswith("rat")), F.lit(1))


def split_clean(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with every feature, rows missing any) of a feature table."""
    missing = None
    for c in FEATURES:
        m = F.col(c).isNull() | F.isnan(F.col(c))
        missing = m if missing is None else missing | m
    return df.filter(~missing), df.filter(missing)


def class_order(df: DataFrame, col: str = "cue") -> list[str]:
    """Class names, most frequent first (ties alphabetical); collects one row per class."""
    return [r[col] for r in C.label_order(df, col).orderBy("label").select(col).collect()]


class NoTrainingRows(ValueError):
    """Raised when quarantining incomplete rows leaves nothing to fit."""


SCORED_SCHEMA = "trial_n string, cue string, label double, prediction double, probability double"


@dataclass
class CueModelRun:
    model: PipelineModel
    model_path: str
    classes: list[str]
    train: DataFrame
    test: DataFrame
    quarantine_path: str
    test_files: str


def train_cue_model(features: DataFrame, out_dir: str, seed: int = SEED, split_group: str | None = None,
                    train_share: float = 0.7, shards: int = STREAM_SHARDS) -> CueModelRun:
    """Fit the cue classifier and leave its artefacts under ``out_dir``.

    Writes all rows once, the quarantined ones, the fitted pipeline (for batch and stream scoring) and the
    test split as ``shards`` headed CSV files in the stream layout (trial_n, features, cue).
    Rows are split by their whole content; with ``split_group`` (e.g. an animal column) whole
    groups are.
    """
    # The rows are read for the quarantine, the class order, the fit and the test files.
    features.write.mode("overwrite").parquet(f"{out_dir}/rows")
    clean, quarantine = split_clean(features.sparkSession.read.parquet(f"{out_dir}/rows"))
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    classes = class_order(clean)
    if not classes:
        raise NoTrainingRows("no feature row is complete: every row misses a feature, nothing to fit")
    split = (C.split_groups(clean, split_group, seed, train_share) if split_group
             else C.seeded_split(clean, ["trial_n", "cue", *FEATURES], seed, train_share))
    train = split.filter(F.col("split") == "train").drop("split")
    test = split.filter(F.col("split") == "test").drop("split")
    model = C.logistic_pipeline(FEATURES, classes).fit(train)
    model.write().overwrite().save(f"{out_dir}/model")
    write_sharded(test.select("trial_n", *FEATURES, "cue"), f"{out_dir}/test_files", shards)
    return CueModelRun(model, f"{out_dir}/model", classes, train, test, f"{out_dir}/quarantine",
                       f"{out_dir}/test_files")


def train_cue_classifier(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Held-out test rows scored by the logistic cue model trained on a seeded 70% of clean rows.

    The model and its files go to ``target``; a rerun replaces them.
    """
    try:
        run = train_cue_model(feature_rows(spark, base_dir), run_folder(spark, "cue_model", target))
    except NoTrainingRows:
        return spark.createDataFrame([], SCORED_SCHEMA)
    return C.score(run.model, run.test, ["trial_n", "cue"])


def train_cue_classifier_by_animal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Same classifier with animals, not rows, split 70/30, so no animal is on both sides."""
    rows = feature_rows(spark, base_dir).withColumn("animal", animal_of())
    try:
        run = train_cue_model(rows, run_folder(spark, "cue_model_by_animal"), split_group="animal")
    except NoTrainingRows:
        return spark.createDataFrame([], "trial_n string, animal string, " + SCORED_SCHEMA.split(", ", 1)[1])
    return C.score(run.model, run.test, ["trial_n", "animal", "cue"])


def evaluate_cue_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts, accuracy and hard-label AUC on the training and test splits."""
    try:
        run = train_cue_model(feature_rows(spark, base_dir), run_folder(spark, "cue_model"))
    except NoTrainingRows:
        empty = spark.createDataFrame([], "split string, prediction double, label double")
        return M.binary_confusion(empty, "prediction", "label", 1.0, by=["split"])
    scored = (C.score(run.model, run.train, []).withColumn("split", F.lit("train"))
              .unionByName(C.score(run.model, run.test, []).withColumn("split", F.lit("test"))))
    return M.binary_confusion(scored, "prediction", "label", 1.0, by=["split"])


def cue_feature_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type and null count of each of the 68 columns over the raw rows."""
    return S.profile(read_table(spark, base_dir, "cue_features"), distinct=False)


CUE_FEATURE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS ordinal, '{c}' AS column_name, '{'string' if c in ('trial_n', 'cue') else 'double'}' AS data_type, "
    f"count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_null FROM cue_features"
    for i, c in enumerate(["trial_n", "cue", *FEATURES]))


def cue_label_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cue name to numeric label, most frequent first (ties alphabetical)."""
    return C.label_order(feature_rows(spark, base_dir), "cue").select("cue", "n_rows", "label")


CUE_LABEL_INDEX_SQL = """
WITH c AS (SELECT cue, count(*) AS n_rows FROM (SELECT DISTINCT * FROM cue_features) WHERE cue IS NOT NULL GROUP BY cue)
SELECT cue, n_rows::BIGINT AS n_rows, (row_number() OVER (ORDER BY n_rows DESC, cue) - 1)::DOUBLE AS label FROM c
"""


def cue_train_test_split(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Every distinct row assigned 'train' (about 70%) or 'test' by a hash of the seed and its content."""
    rows = feature_rows(spark, base_dir)
    return C.seeded_split(rows, ["trial_n", "cue", *FEATURES], seed).select("trial_n", "cue", "split")


def cue_logistic_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unpenalised maximum-likelihood logistic coefficients on all clean rows."""
    clean, _ = split_clean(feature_rows(spark, base_dir))
    clean = clean.filter(F.col("cue").isNotNull())
    classes = class_order(clean)
    if not classes:
        return spark.createDataFrame([], "term string, coefficient double")
    model = C.logistic_pipeline(FEATURES, classes, max_iter=1000, tol=1e-10).fit(clean)
    return C.logistic_coefficients(model, FEATURES, spark)


def cue_feature_welch_tests(spark: SparkSession, base_dir: str, a: str = "coke", b: str = "saline") -> DataFrame:
    """Welch two-sample t test of every feature between two cues, from one grouped aggregate."""
    rows = feature_rows(spark, base_dir).filter(F.col("cue").isin(a, b))
    aggs = []
    for i, c in enumerate(FEATURES):
        aggs += [F.count(c).alias(f"n{i}"), F.avg(c).alias(f"m{i}"), F.var_samp(c).alias(f"v{i}")]
    wide = rows.groupBy("cue").agg(*aggs)
    long = wide.select("cue", F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"n{i}").alias("n"), F.col(f"m{i}").alias("m"),
                 F.col(f"v{i}").alias("v")) for i, c in enumerate(FEATURES)])))

    def pick(col: str, cue: str):
        return F.max(F.when(F.col("cue") == cue, F.col(col)))
    per = long.groupBy("feature").agg(
        F.coalesce(pick("n", a), F.lit(0)).cast("bigint").alias("n_coke"),
        F.coalesce(pick("n", b), F.lit(0)).cast("bigint").alias("n_saline"),
        pick("m", a).alias("mean_coke"), pick("m", b).alias("mean_saline"),
        pick("v", a).alias("_va"), pick("v", b).alias("_vb"))
    na, nb = F.col("n_coke"), F.col("n_saline")
    ua, ub = F.col("_va") / na, F.col("_vb") / nb
    ok = (na >= 2) & (nb >= 2) & ~((F.col("_va") == 0) & (F.col("_vb") == 0))
    t = F.when(ok, (F.col("mean_coke") - F.col("mean_saline")) / F.sqrt(ua + ub))
    dof = F.when(ok, (ua + ub) ** 2 / (ua * ua / (na - 1) + ub * ub / (nb - 1)))
    out = per.withColumn("t", t).withColumn("df", dof)
    return out.select("feature", "n_coke", "n_saline", "mean_coke", "mean_saline", "t", "df",
                      D.t_two_sided_p(F.col("t"), F.col("df")).alias("p"))


def cue_feature_corr_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairwise-deletion correlation of the 66 features within each cue: which families move together."""
    from trialframe.operators.aggregates import corr_matrix
    return corr_matrix(feature_rows(spark, base_dir), FEATURES, by=["cue"])


def cue_feature_pca(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation PCA of the 66 features over distinct complete rows: variance per component."""
    rows = complete_rows(feature_rows(spark, base_dir), FEATURES)
    return fit_correlation_pca(rows, FEATURES).variance(spark)


def assemble_feature_files(spark: SparkSession, files: dict[str, dict[str, str]], key: list[str]) -> DataFrame:
    """Read six typed feature files per cue, inner-join them on ``key``, tag the cue, union the cues.

    ``files`` maps a cue to {family: path}, families as in :meth:`FeatureSpec.families`.
    Each file holds ``key`` columns then its family's feature columns, with a header.
    A trial missing from any file of its cue is dropped.
    """
    from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

    from trialframe.sources.files import scan_csv_typed
    fam = DEFAULT.families()
    key_types = {"index": LongType(), "recording_id": LongType(), "trial_n": StringType(), "event": StringType()}
    parts = []
    for cue, paths in sorted(files.items()):
        joined = None
        for name, cols in fam.items():
            schema = StructType([StructField(k, key_types.get(k, StringType())) for k in key]
                                + [StructField(c, DoubleType()) for c in cols])
            df = scan_csv_typed(spark, paths[name], schema)
            joined = df if joined is None else joined.join(df, key, "inner")
        parts.append(joined.withColumn("cue", F.lit(cue)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*key, "cue", *FEATURES)


def treatment_effect_by_feature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Welch test of every trial feature between treated and control animals, per cue.

    An animal counts once, with the mean over its trials, however many it has. Fails when a trial
    names no animal of the ``animals`` table.
    """
    from trialframe.operators.inference import welch_columns
    rows = feature_rows(spark, base_dir).withColumn("animal", animal_of())
    per = rows.groupBy("animal", "cue").agg(*[F.avg(c).alias(c) for c in FEATURES])
    # One row per animal and cue from here on.
    per = per.join(read_table(spark, base_dir, "animals").select("animal", "treatment"), "animal", "left").checkpoint()
    unknown = [r["animal"] for r in per.filter("treatment IS NULL").select("animal").distinct().collect()]
    if unknown:
        raise ValueError(f"trials of animals that the animals table does not hold: {unknown}")
    values = per.unpivot(["cue", "treatment"], FEATURES, "feature", "value")
    sides = {"chabc": "ChABC", "vehicle": "Vehicle"}
    stats = [f(F.when(F.col("treatment") == t, F.col("value"))).alias(f"{name}_{side}")
             for side, t in sides.items() for name, f in (("n", F.count), ("mean", F.avg), ("var", F.var_samp))]
    grid = spark.createDataFrame([(f, c) for f in FEATURES for c in ("coke", "saline")], "feature string, cue string")
    out = grid.join(values.groupBy("feature", "cue").agg(*stats), ["feature", "cue"], "left").fillna(0, ["n_chabc", "n_vehicle"])
    _, _, t, dof = welch_columns(*[F.col(f"{name}_{side}") for side in sides for name in ("n", "mean", "var")])
    return out.withColumns({"t": t, "df": dof}).select(
        "feature", "cue", "n_chabc", "n_vehicle", "mean_chabc", "mean_vehicle", "t", "df", D.t_two_sided_p("t", "df").alias("p"))
