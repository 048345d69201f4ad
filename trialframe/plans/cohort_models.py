"""Classifiers of the clinical rating on the subject model table: discriminant analysis and forests.

Predictors (9): yearly atrophy rate, days since first visit, sex (1 for M), age, education,
social position, cognitive score, intracranial volume and normalised brain volume. Rows
with any missing predictor are left out. Fitting collects only model-sized summaries to the
driver; scoring stays a projection over the rows.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialframe.operators import aggregates as A
from trialframe.operators import classify as C
from trialframe.operators import forest as FR
from trialframe.operators import metrics as M
from trialframe.operators.lda import fit_lda
from trialframe.plans.cohort import dementia_labels, subject_model_rows
from trialframe.session import shared_dir
from trialframe.sources.tables import complete_rows, visits

PREDICTORS = ["rate", "mr_delay", "sex_m", "age", "educ", "ses", "mmse", "etiv", "nwbv"]
RATINGS = (0.0, 0.5, 1.0, 2.0)
RATING_NAMES = ("post_0", "post_05", "post_1", "post_2")


def model_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subject model rows with sex coded 0/1 and every predictor present, with the dementia label."""
    smt = subject_model_rows(visits(spark, base_dir)).withColumn("sex_m", (F.col("sex") == "M").cast("int"))
    return dementia_labels(complete_rows(smt, PREDICTORS))


def cdr_lda_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Priors, class means and discriminant coefficients of the rating model."""
    return fit_lda(model_rows(spark, base_dir), "cdr", PREDICTORS).fit_table(spark)


def _rating_posteriors(model, rows: DataFrame) -> DataFrame:
    post = model.posterior_frame(rows, ["subject_id", "cdr"])
    cols = []
    for rating, name in zip(RATINGS, RATING_NAMES):
        k = next((i for i, c in enumerate(model.classes) if float(c) == rating), None)
        cols.append((F.col(f"_post{k}") if k is not None else F.lit(None).cast("double")).alias(name))
    return post.select("subject_id", "cdr", "predicted", *cols)


def cdr_lda_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted rating and posterior of every rating for each subject."""
    rows = model_rows(spark, base_dir)
    return _rating_posteriors(fit_lda(rows, "cdr", PREDICTORS), rows)


def cdr_lda_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coordinates of each subject on up to three discriminant axes."""
    rows = model_rows(spark, base_dir)
    model = fit_lda(rows, "cdr", PREDICTORS)
    return rows.select("subject_id", "cdr", *model.projection_columns(3))


def cdr_lda_axes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which predictors separate the ratings, and how much of the separation each discriminant axis carries."""
    return fit_lda(model_rows(spark, base_dir), "cdr", PREDICTORS).axes_table(spark)


def lda_classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-rating and overall quality of the discriminant predictions."""
    return M.classification_report(cdr_lda_predict(spark, base_dir), "predicted", "cdr")


def cdr_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted against actual rating counts, all level pairs including empty ones."""
    ct = A.crosstab_full(cdr_lda_predict(spark, base_dir), "predicted", "cdr")
    return ct.select("predicted", F.col("cdr").alias("actual"), "n")


def _lda_dementia(train: DataFrame, rows: DataFrame) -> DataFrame:
    """subject_id, dementia and score (posterior of Demented) of ``rows``, by the model fitted on ``train``."""
    model = fit_lda(train, "dementia", PREDICTORS)
    if "Demented" not in model.classes:  # no row can be of that class
        return rows.select("subject_id", "dementia", F.lit(0.0).alias("score"))
    k = model.classes.index("Demented")
    return model.posterior_frame(rows, ["subject_id", "dementia"]).select(
        "subject_id", "dementia", F.col(f"_post{k}").alias("score"))


def dementia_lda_roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC curve of the two-class discriminant posterior of Demented."""
    rows = model_rows(spark, base_dir)
    scores = _lda_dementia(rows, rows)
    return M.roc_curve(scores, "score", "dementia", "Demented")


def dementia_lda_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trapezoidal AUC of the two-class discriminant posterior (ties count one half)."""
    rows = model_rows(spark, base_dir)
    scores = _lda_dementia(rows, rows)
    return M.roc_auc(scores, "score", "dementia", "Demented")


# ---------------------------------------------------------------------------------------------
# Random forests

FOREST_TREES = 500
SEED = 1234
DEMENTIA = ("Demented", "Nondemented")  # in the order of dementia_code


def _split_subjects(rows: DataFrame, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    # Fits and scores read the subjects many times.
    shared_dir(rows.sparkSession)
    s = C.seeded_split(rows, ["subject_id"], seed, 0.7).checkpoint()
    return s.filter(F.col("split") == "train").drop("split"), s.filter(F.col("split") == "test").drop("split")


def _labelled(rows: DataFrame, col: str, levels) -> DataFrame:
    """Rows with a feature vector and the position of ``col`` in ``levels`` as label."""
    feats = VectorAssembler(inputCols=PREDICTORS, outputCol="features", handleInvalid="skip")
    position = F.array_position(F.array(*[F.lit(v) for v in levels]), F.col(col)) - 1
    return feats.transform(rows.withColumn("label", position.cast("double")))


def _forest(train: DataFrame, col: str, levels, trees: int = FOREST_TREES) -> FR.Forest:
    return FR.fit_forest(_labelled(train, col, levels), "subject_id", len(levels), SEED, trees, bags=min(trees, 25))


def _rating_votes(forest: FR.Forest, test: DataFrame, keep: list[str]) -> DataFrame:
    """keep..., predicted rating (ties to the smaller one) and the share of trees that voted for it."""
    votes = forest.votes(_labelled(test, "cdr", RATINGS), keep)
    rating = F.element_at(F.array(*[F.lit(r) for r in RATINGS]), FR.majority("votes") + 1)
    return votes.select(*keep, rating.alias("predicted"), (F.array_max("votes") / float(forest.trees)).alias("vote_share"))


def cdr_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """500-tree forest of the rating on 70% of subjects; majority vote and its share for the rest."""
    train, test = _split_subjects(model_rows(spark, base_dir))
    return _rating_votes(_forest(train, "cdr", RATINGS), test, ["subject_id", "cdr"])


def cdr_forest_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gini importance (normalised) and permutation importance on test subjects, per predictor."""
    train, test = _split_subjects(model_rows(spark, base_dir))
    forest = _forest(train, "cdr", RATINGS)
    copies = FR.shuffled_columns(test.select("subject_id", "cdr", *PREDICTORS), "subject_id", PREDICTORS, SEED)
    right = (F.col("predicted") == F.col("cdr")).cast("double")
    accuracy = _rating_votes(forest, copies, ["subject_id", "cdr", "shuffled"]).groupBy("shuffled").agg(F.avg(right).alias("accuracy"))
    plain = accuracy.filter("shuffled IS NULL").select(F.col("accuracy").alias("plain"))
    # Nine predictors and one row of plain accuracy.
    drop = accuracy.filter("shuffled IS NOT NULL").crossJoin(plain).select(
        F.col("shuffled").alias("predictor"), (F.col("plain") - F.col("accuracy")).alias("permutation_importance"))
    gini = spark.createDataFrame(list(zip(PREDICTORS, forest.importances())), "predictor string, gini_importance double")
    rank = F.row_number().over(Window.orderBy(F.desc("gini_importance"), "predictor"))
    return gini.join(drop, "predictor", "left").select(
        "predictor", "gini_importance", "permutation_importance", rank.cast("int").alias("rank"))


def cdr_forest_oob_error(spark: SparkSession, base_dir: str, trees: int = FOREST_TREES) -> DataFrame:
    """Out-of-bag error of the rating forest as trees are added (t = 1..trees), overall and per rating."""
    train, _ = _split_subjects(model_rows(spark, base_dir))
    curve = _forest(train, "cdr", RATINGS, trees).out_of_bag_curve(_labelled(train, "cdr", RATINGS))

    def error(of) -> Column:
        return F.try_divide(F.sum(F.when(of, F.col("n_wrong"))), F.sum(F.when(of, F.col("n_classified"))))
    names = ("err_0", "err_05", "err_1", "err_2")
    return curve.groupBy(F.col("trees").cast("int").alias("trees")).agg(
        error(F.lit(True)).alias("oob_error"), *[error(F.col("label") == k).alias(n) for k, n in enumerate(names)])


def _oob_confusion(train: DataFrame, col: str, levels, codes, target: str) -> DataFrame:
    labelled = _labelled(train, col, levels)
    votes = _forest(train, col, levels).votes(labelled, ["subject_id", "label"], left_out=True)
    code = F.array(*[F.lit(float(c)) for c in codes])
    named = votes.select("label", FR.majority("votes").alias("_class")).select(
        F.element_at(code, F.col("label").cast("int") + 1).alias("actual"), F.element_at(code, F.col("_class") + 1).alias("predicted"))
    cells = A.crosstab_full(named.filter("predicted IS NOT NULL"), "actual", "predicted",
                            levels=named.select(F.col("actual").alias("_l")).distinct())
    row = Window.partitionBy("actual")
    wrong = F.sum(F.when(F.col("actual") != F.col("predicted"), F.col("n")).otherwise(0)).over(row)
    return cells.select(F.lit(target).alias("target"), "actual", "predicted", "n",
                        F.try_divide(wrong, F.sum("n").over(row)).alias("class_error"))


def forest_oob_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which classes the rating forest and the dementia forest confuse, judged by the trees that never saw a subject."""
    train, _ = _split_subjects(model_rows(spark, base_dir))
    return (_oob_confusion(train, "cdr", RATINGS, RATINGS, "cdr")
            .unionByName(_oob_confusion(train, "dementia", DEMENTIA, (1, 2), "dementia")))


# ---------------------------------------------------------------------------------------------
# Quality on subjects that the models have not seen


def _heldout_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """model, cdr and predicted for every test subject and both rating models."""
    train, test = _split_subjects(model_rows(spark, base_dir))
    lda = fit_lda(train, "cdr", PREDICTORS).posterior_frame(test, ["subject_id", "cdr"])
    forest = _rating_votes(_forest(train, "cdr", RATINGS), test, ["subject_id", "cdr"])
    return (lda.select(F.lit("lda").alias("model"), "cdr", "predicted")
            .unionByName(forest.select(F.lit("forest").alias("model"), "cdr", "predicted")))


def heldout_rating_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality per model and rating on unseen subjects, and whether it beats always naming the commonest rating."""
    report = M.class_quality(_heldout_ratings(spark, base_dir), "predicted", "cdr", by=["model"])
    return report.select("model", "cdr", (F.col("tp") + F.col("fn")).alias("n_actual"),
                         (F.col("tp") + F.col("fp")).alias("n_predicted"), F.col("tp").alias("n_correct"),
                         "sensitivity", "specificity", "ppv", "npv", "balanced_accuracy",
                         "accuracy", "acc_low", "acc_high", "nir", "kappa", "nir_p")


def heldout_rating_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted against actual rating counts per model on unseen subjects, empty cells included."""
    # One row per model and pair of ratings.
    cells = _heldout_ratings(spark, base_dir).groupBy("model", "predicted", F.col("cdr").alias("actual")).agg(
        F.count(F.lit(1)).alias("n")).checkpoint()
    levels = F.array_distinct(F.concat(F.collect_set("predicted"), F.collect_set("actual")))
    grid = (cells.agg(levels.alias("_levels"))
            .select(F.explode(F.array(F.lit("lda"), F.lit("forest"))).alias("model"), "_levels")
            .select("model", F.explode("_levels").alias("predicted"), "_levels")
            .select("model", "predicted", F.explode("_levels").alias("actual")))
    return grid.join(cells, ["model", "predicted", "actual"], "left").select(
        "model", "predicted", "actual", F.coalesce("n", F.lit(0).cast("long")).alias("n"))


def _dementia_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """model, sample, dementia and score: both models on the test subjects, discriminant analysis on its own too."""
    train, test = _split_subjects(model_rows(spark, base_dir))
    sampled = train.withColumn("sample", F.lit("train")).unionByName(test.withColumn("sample", F.lit("test")))
    lda = _lda_dementia(train, sampled).join(sampled.select("subject_id", "sample"), "subject_id")
    forest = _forest(train, "dementia", DEMENTIA)
    votes = forest.votes(_labelled(test, "dementia", DEMENTIA), ["dementia", "subject_id"])
    return lda.select(F.lit("lda").alias("model"), "sample", "dementia", "score").unionByName(votes.select(
        F.lit("forest").alias("model"), F.lit("test").alias("sample"), "dementia",
        (F.col("votes")[0] / float(forest.trees)).alias("score")))


def dementia_model_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missed patients and false alarms of the two-class models, with Demented as the positive class."""
    called = F.when(F.col("score") >= 0.5, DEMENTIA[0]).otherwise(DEMENTIA[1])
    counts = M.confusion_counts(_dementia_scores(spark, base_dir).withColumn("called", called), "called", "dementia",
                                DEMENTIA[0], by=["model", "sample"])
    judged = spark.createDataFrame([("lda", "train"), ("lda", "test"), ("forest", "test")], "model string, sample string")
    counts = judged.join(counts, ["model", "sample"], "left").fillna(0)  # also without any test subject
    return M.binary_quality(counts).select(
        "model", "sample", F.lit(DEMENTIA[0]).alias("positive"), "tp", "fp", "tn", "fn", "sensitivity", "specificity", "ppv",
        "npv", "balanced_accuracy", "accuracy", "acc_low", "acc_high", "nir", "kappa", "mcnemar_p")


def heldout_roc_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC curves of both dementia models on unseen subjects, to compare them and choose a threshold."""
    scores = _dementia_scores(spark, base_dir).filter("sample = 'test'")
    return M.roc_points(scores, "score", "dementia", DEMENTIA[0], by=["model"])


def compare_models_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out AUC for dementia of a two-class discriminant model and a two-class forest."""
    scores = _dementia_scores(spark, base_dir).filter("sample = 'test'")
    found = M.roc_auc(scores, "score", "dementia", DEMENTIA[0], by=["model"])
    models = spark.createDataFrame([("lda",), ("forest",)], "model string")
    return models.join(found, "model", "left").fillna(0, ["n_pos", "n_neg"])  # also without any test subject
