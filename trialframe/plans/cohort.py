"""Longitudinal cohort jobs over the ``visits`` table.

Each public job takes ``(spark, base_dir)`` and returns a lazy DataFrame. Where SQL can
state the result exactly, a reference query for DuckDB sits beside the job as a
``*_SQL`` constant; it reads the raw tables registered as views under their names.

The panel is keyed by (subject_id, visit). Per-subject work is expressed as grouped
aggregates (map-side combined) joined back by key, never as windows over a subject's raw
rows, so a subject with an outsized share of rows does not pin one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialframe.operators import aggregates as A
from trialframe.operators import inference as I
from trialframe.operators import summaries as S
from trialframe.operators.normality import shapiro_wilk
from trialframe.sources.tables import VISIT_COLUMNS, VISIT_NUMERIC, read_table, visits

DAYS_PER_YEAR = 365.0


# ---------------------------------------------------------------------------------------------
# Building blocks shared by the jobs


def subject_rates(v: DataFrame) -> DataFrame:
    """Yearly rate of brain-volume change per (subject, cohort): 365 * slope of nwbv on mr_delay.

    Subjects need at least two distinct mr_delay values. A subject listed under several
    cohorts contributes its rate to each of them.
    """
    # One aggregate per subject: the slope and the (few) cohorts it is listed under.
    g = (v.groupBy("subject_id")
         .agg(F.regr_sxx(F.col("nwbv"), F.col("mr_delay")).alias("_sxx"),
              F.regr_sxy(F.col("nwbv"), F.col("mr_delay")).alias("_sxy"),
              F.collect_set("cohort").alias("_cohorts"))
         .filter(F.col("_sxx") > 0))
    return g.select("subject_id", F.explode("_cohorts").alias("cohort"),
                    (F.col("_sxy") / F.col("_sxx") * DAYS_PER_YEAR).alias("rate"))


def latest_row_per_subject(v: DataFrame) -> DataFrame:
    """One row per subject: highest visit, then larger mr_delay, then smaller mri_id.

    A single ``min`` over a struct whose leading fields are negated sort keys: one grouped
    aggregate with partial aggregation, no window over raw rows.
    """
    rest = [c for c in VISIT_COLUMNS if c not in ("subject_id",)]
    key = F.struct((-F.col("visit")).alias("_k1"), (-F.col("mr_delay")).alias("_k2"),
                   F.col("mri_id").alias("_k3"), *[F.col(c) for c in rest])
    return v.groupBy("subject_id").agg(F.min(key).alias("_r")).select("subject_id", *[f"_r.{c}" for c in rest])


def subject_model_rows(v: DataFrame) -> DataFrame:
    """Model-ready subject rows: latest visit, rate, and ses/mmse filled from group medians."""
    rates = I.ols_slopes(v, "nwbv", "mr_delay", "subject_id").select(
        "subject_id", (F.col("slope") * DAYS_PER_YEAR).alias("rate"))
    latest = latest_row_per_subject(v).join(rates, "subject_id")
    filled = A.impute_group_median(latest, {"ses": "educ", "mmse": "cdr"}, ["ses", "mmse"], suffix="_f")
    return filled.select("subject_id", "cohort", "rate", "mr_delay", "sex", "age", "educ",
                         F.col("ses_f").alias("ses"), F.col("mmse_f").alias("mmse"), "etiv", "nwbv", "cdr")


def baseline(v: DataFrame) -> DataFrame:
    return v.filter(F.col("visit") == 1)


# ---------------------------------------------------------------------------------------------
# Ingest


def validate_visits(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split visit rows into (valid, quarantined).

    Exact repeated rows count once. A row is invalid when visit < 1, mr_delay < 0, cdr is
    not a known rating, mri_id is missing, a present ses lies outside 1..5, a present mmse outside 0..30, or
    another distinct row carries the same mri_id (all rows of that mri_id are quarantined).
    """
    d = raw.select(*VISIT_COLUMNS).distinct()
    clash = d.groupBy("mri_id").agg(F.count(F.lit(1)).alias("_copies")).filter("_copies > 1")
    d = d.join(clash, "mri_id", "left")
    bad = ((F.col("visit") < 1) | (F.col("mr_delay") < 0) | ~F.col("cdr").isin(0.0, 0.5, 1.0, 2.0)
           | F.col("cdr").isNull()
           | (F.col("ses").isNotNull() & ~F.col("ses").between(1, 5))
           | (F.col("mmse").isNotNull() & ~F.col("mmse").between(0, 30))
           | F.col("mri_id").isNull() | F.col("_copies").isNotNull())
    d = d.withColumn("_bad", F.coalesce(bad, F.lit(True)))
    valid = d.filter(~F.col("_bad")).select(*VISIT_COLUMNS)
    quarantine = d.filter(F.col("_bad")).select(*VISIT_COLUMNS)
    return valid, quarantine


def ingest_visit_table(raw: DataFrame, out_dir: str) -> DataFrame:
    """Validate visits and write ``<out_dir>/visits`` and ``<out_dir>/visits_quarantine``.

    A rerun replaces both tables. Returns the written visit table, read back.
    """
    from trialframe.sources.files import blank_to_null, normalise_columns
    valid, quarantine = validate_visits(blank_to_null(normalise_columns(raw)))
    valid.write.mode("overwrite").parquet(f"{out_dir}/visits")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/visits_quarantine")
    return raw.sparkSession.read.parquet(f"{out_dir}/visits")


def ingest_visits(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Typed, validated visit table with one row per scan, written to ``target`` (a rerun replaces it)."""
    from trialframe.session import run_folder
    return ingest_visit_table(read_table(spark, base_dir, "visits"), run_folder(spark, "ingest_visits", target))


INGEST_VISITS_SQL = """
WITH d AS (SELECT DISTINCT * REPLACE (nullif(trim(subject_id), '') AS subject_id, nullif(trim(mri_id), '') AS mri_id,
                                      nullif(trim(cohort), '') AS cohort, nullif(trim(sex), '') AS sex,
                                      nullif(trim(hand), '') AS hand) FROM visits),
c AS (SELECT mri_id, count(*) AS copies FROM d GROUP BY mri_id)
SELECT d.* FROM d JOIN c USING (mri_id)
WHERE visit >= 1 AND mr_delay >= 0 AND cdr IN (0, 0.5, 1, 2)
  AND (ses IS NULL OR ses BETWEEN 1 AND 5) AND (mmse IS NULL OR mmse BETWEEN 0 AND 30) AND copies = 1
"""


# ---------------------------------------------------------------------------------------------
# Trends


def cohort_trend_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cohort: number of subjects with a yearly atrophy rate, their mean and sample sd."""
    r = subject_rates(visits(spark, base_dir, ["subject_id", "cohort", "mr_delay", "nwbv"]))
    return (r.groupBy("cohort")
            .agg(F.count("rate").cast("bigint").alias("n_subjects"), F.avg("rate").alias("mean_rate"),
                 F.stddev_samp("rate").alias("sd_rate")))


_RATES_CTE = """
v AS (SELECT DISTINCT * FROM visits),
s AS (SELECT subject_id, regr_sxy(nwbv, mr_delay) / regr_sxx(nwbv, mr_delay) * 365.0 AS rate
      FROM v GROUP BY subject_id HAVING regr_sxx(nwbv, mr_delay) > 0),
r AS (SELECT p.subject_id, p.cohort, s.rate FROM (SELECT DISTINCT subject_id, cohort FROM v) p JOIN s USING (subject_id))
"""

COHORT_TREND_SUMMARY_SQL = "WITH " + _RATES_CTE + """
SELECT cohort, count(rate)::BIGINT AS n_subjects, avg(rate) AS mean_rate, stddev_samp(rate) AS sd_rate
FROM r GROUP BY cohort
"""


def ols_by_subject(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of nwbv on mr_delay per subject, as two tidy term rows each."""
    v = visits(spark, base_dir, ["subject_id", "mr_delay", "nwbv"])
    return I.ols_by_group(v, "nwbv", "mr_delay", "subject_id", term_name="mr_delay")


def latest_visit_per_subject(spark: SparkSession, base_dir: str) -> DataFrame:
    """All distinct rows at each subject's highest visit number (ties kept)."""
    v = visits(spark, base_dir)
    top = v.groupBy("subject_id").agg(F.max("visit").alias("_top"))
    return v.join(top, "subject_id").filter(F.col("visit") == F.col("_top")).select(*VISIT_COLUMNS)


LATEST_VISIT_PER_SUBJECT_SQL = """
WITH v AS (SELECT DISTINCT * FROM visits), t AS (SELECT subject_id, max(visit) AS top FROM v GROUP BY subject_id)
SELECT v.* FROM v JOIN t USING (subject_id) WHERE v.visit = t.top
"""


def subject_model_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One model-ready row per subject with a rate: latest visit, rate, filled ses and mmse."""
    return subject_model_rows(visits(spark, base_dir))


_SUBJECT_CTE = _RATES_CTE + """,
lt AS (SELECT * FROM (SELECT v.*, row_number() OVER (PARTITION BY subject_id ORDER BY visit DESC, mr_delay DESC, mri_id)
                      AS rn FROM v) WHERE rn = 1),
l AS (SELECT lt.*, s.rate FROM lt JOIN s USING (subject_id)),
ms AS (SELECT educ, median(ses) AS med_ses FROM l WHERE ses IS NOT NULL AND mmse IS NOT NULL GROUP BY educ),
mm AS (SELECT cdr, median(mmse) AS med_mmse FROM l WHERE ses IS NOT NULL AND mmse IS NOT NULL GROUP BY cdr),
smt AS (SELECT l.subject_id, l.cohort, l.rate, l.mr_delay, l.sex, l.age, l.educ,
               coalesce(l.ses::DOUBLE, ms.med_ses) AS ses, coalesce(l.mmse::DOUBLE, mm.med_mmse) AS mmse,
               l.etiv, l.nwbv, l.cdr
        FROM l LEFT JOIN ms USING (educ) LEFT JOIN mm USING (cdr))
"""

SUBJECT_MODEL_TABLE_SQL = "WITH " + _SUBJECT_CTE + "SELECT * FROM smt"


def impute_visit_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """ses and mmse on every visit, gaps filled from medians of complete visits (by educ, by cdr)."""
    v = visits(spark, base_dir, ["ses", "mmse", "educ", "cdr"])
    f = A.impute_group_median(v, {"ses": "educ", "mmse": "cdr"}, ["ses", "mmse"], suffix="_filled")
    return f.select("mri_id", "ses_filled", "mmse_filled", F.col("ses").isNull().alias("ses_imputed"),
                    F.col("mmse").isNull().alias("mmse_imputed"))


IMPUTE_VISIT_GAPS_SQL = """
WITH v AS (SELECT DISTINCT * FROM visits),
ms AS (SELECT educ, median(ses) AS m FROM v WHERE ses IS NOT NULL AND mmse IS NOT NULL GROUP BY educ),
mm AS (SELECT cdr, median(mmse) AS m FROM v WHERE ses IS NOT NULL AND mmse IS NOT NULL GROUP BY cdr)
SELECT v.mri_id, coalesce(v.ses::DOUBLE, ms.m) AS ses_filled, coalesce(v.mmse::DOUBLE, mm.m) AS mmse_filled,
       v.ses IS NULL AS ses_imputed, v.mmse IS NULL AS mmse_imputed
FROM v LEFT JOIN ms USING (educ) LEFT JOIN mm USING (cdr)
"""


def incomplete_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct visits with at least one null column, naming the null columns in table order."""
    v = visits(spark, base_dir)
    names = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in VISIT_COLUMNS])
    count = sum((F.col(c).isNull().cast("int") for c in VISIT_COLUMNS[1:]), F.col(VISIT_COLUMNS[0]).isNull().cast("int"))
    return (v.select("mri_id", "subject_id", "visit", count.alias("n_missing"), names.alias("missing"))
            .filter(F.col("n_missing") > 0))


INCOMPLETE_VISITS_SQL = """
WITH v AS (SELECT DISTINCT * FROM visits)
SELECT mri_id, subject_id, visit, n_missing, missing FROM (
  SELECT mri_id, subject_id, visit,
    (""" + " + ".join(f"({c} IS NULL)::INT" for c in VISIT_COLUMNS) + """) AS n_missing,
    concat_ws(',', """ + ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in VISIT_COLUMNS) + """) AS missing
  FROM v) WHERE n_missing > 0
"""


def dementia_labels(smt: DataFrame) -> DataFrame:
    """Two-class target from the rating: code 1 'Demented' when cdr > 0, code 2 'Nondemented' when 0."""
    code = F.when(F.col("cdr") > 0, F.lit(1)).when(F.col("cdr") == 0, F.lit(2))
    return (smt.withColumn("dementia_code", code.cast("int"))
            .withColumn("dementia", F.when(F.col("dementia_code") == 1, "Demented")
                        .when(F.col("dementia_code") == 2, "Nondemented")))


def dementia_binary_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Any dementia (cdr > 0, code 1) against none (code 2) per subject."""
    return dementia_labels(subject_model_rows(visits(spark, base_dir))).select(
        "subject_id", "cdr", "dementia_code", "dementia")


DEMENTIA_BINARY_LABEL_SQL = "WITH " + _SUBJECT_CTE + """
SELECT subject_id, cdr, CASE WHEN cdr > 0 THEN 1 ELSE 2 END AS dementia_code,
       CASE WHEN cdr > 0 THEN 'Demented' ELSE 'Nondemented' END AS dementia FROM smt
"""


def visits_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each visit column's type, null count and distinct count over the raw rows."""
    return S.profile(read_table(spark, base_dir, "visits").select(*VISIT_COLUMNS), distinct=True)


_SPARK_TYPES = {"subject_id": "string", "mri_id": "string", "cohort": "string", "visit": "int", "mr_delay": "int",
                "sex": "string", "hand": "string", "age": "int", "educ": "int", "ses": "int", "mmse": "int",
                "cdr": "double", "etiv": "int", "nwbv": "double", "asf": "double"}

VISITS_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS ordinal, '{c}' AS column_name, '{_SPARK_TYPES[c]}' AS data_type, count(*)::BIGINT AS n_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_null, count(DISTINCT {c})::BIGINT AS n_distinct FROM visits"
    for i, c in enumerate(VISIT_COLUMNS))


def first_visits_preview(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` baseline visits by subject_id then mri_id (a top-k, not a full sort)."""
    return baseline(visits(spark, base_dir)).orderBy("subject_id", "mri_id").limit(n)


FIRST_VISITS_PREVIEW_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM visits) WHERE visit = 1 ORDER BY subject_id, mri_id LIMIT 10
"""


# ---------------------------------------------------------------------------------------------
# Distribution summaries of nwbv


def visit_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """30 shared equal-width bins of nwbv per cohort, empty bins included."""
    return S.histogram_shared_bins(visits(spark, base_dir, ["cohort", "nwbv"]), "nwbv", "cohort", 30)


VISIT_HISTOGRAM_SQL = """
WITH v AS (SELECT DISTINCT * FROM visits),
r AS (SELECT min(nwbv) AS lo, max(nwbv) AS hi, (max(nwbv) - min(nwbv)) / 29 AS w FROM v),
b AS (SELECT v.cohort, CASE WHEN r.w = 0 THEN 0
        ELSE least(29, greatest(0, CAST(ceil((v.nwbv - (r.lo - r.w / 2)) / r.w) AS INTEGER) - 1)) END AS bin
      FROM v, r WHERE v.nwbv IS NOT NULL),
c AS (SELECT cohort, bin, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT cohort, bin FROM (SELECT DISTINCT cohort FROM v), range(0, 30) t(bin))
SELECT g.cohort, g.bin::INTEGER AS bin, (r.lo - r.w / 2) + g.bin * r.w AS lo_edge,
       (r.lo - r.w / 2) + (g.bin + 1) * r.w AS hi_edge, coalesce(c.n, 0)::BIGINT AS n
FROM g CROSS JOIN r LEFT JOIN c ON c.cohort = g.cohort AND c.bin = g.bin
"""


def visit_qq_normal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normal Q-Q table of nwbv per cohort, with the quartile line."""
    return S.qq_normal(visits(spark, base_dir, ["cohort", "nwbv"]), "nwbv", "cohort").drop("fit", "lower", "upper")


def baseline_qq_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Are the scan measures normal at the first visit? Q-Q tables of three measures per cohort with a 95% band, in one job."""
    measures = ["etiv", "nwbv", "asf"]
    b = baseline(visits(spark, base_dir, ["visit", "cohort", *measures]))
    long = b.select("cohort", *[F.col(m).cast("double") for m in measures]).unpivot("cohort", measures, "measure", "value")
    return S.qq_normal(long, "value", ["measure", "cohort"]).drop("line_slope", "line_intercept")


def rate_qq_by_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normal Q-Q table of the yearly atrophy rates per cohort, to check normality before comparing cohorts."""
    rates = subject_rates(visits(spark, base_dir, ["subject_id", "cohort", "mr_delay", "nwbv"]))
    return S.qq_normal(rates, "rate", "cohort").drop("fit", "lower", "upper")


def visit_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian kernel density of nwbv per cohort on 512 points."""
    return S.kernel_density(visits(spark, base_dir, ["cohort", "nwbv"]), "nwbv", "cohort", 512)


VISIT_DENSITY_SQL = """
WITH v AS (SELECT DISTINCT * FROM visits),
st AS (SELECT cohort, count(nwbv) AS n, stddev_samp(nwbv) AS sd,
              quantile_cont(nwbv, 0.75) - quantile_cont(nwbv, 0.25) AS iqr, min(nwbv) AS lo, max(nwbv) AS hi
       FROM v WHERE nwbv IS NOT NULL GROUP BY cohort HAVING count(nwbv) >= 2),
b AS (SELECT *, 0.9 * (CASE WHEN least(sd, iqr / 1.34) = 0 THEN sd ELSE least(sd, iqr / 1.34) END)
                * pow(n::DOUBLE, -0.2) AS bw FROM st),
g AS (SELECT b.cohort, b.n, b.bw, p.point, (b.lo - 3 * b.bw) + p.point * ((b.hi - b.lo + 6 * b.bw) / 511) AS x
      FROM b, range(0, 512) p(point) WHERE b.bw > 0)
SELECT g.cohort, g.point::INTEGER AS point, g.x,
       sum(exp(-0.5 * ((g.x - v.nwbv) / g.bw) * ((g.x - v.nwbv) / g.bw)) / sqrt(2 * pi())) / (g.n * g.bw) AS density
FROM g JOIN v ON v.cohort = g.cohort AND v.nwbv IS NOT NULL
GROUP BY g.cohort, g.point, g.x, g.n, g.bw
"""


def visit_box_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of nwbv per cohort."""
    return S.box_summary(visits(spark, base_dir, ["cohort", "nwbv"]), "nwbv", "cohort")


VISIT_BOX_SUMMARY_SQL = """
WITH v AS (SELECT DISTINCT * FROM visits WHERE nwbv IS NOT NULL),
q AS (SELECT cohort, count(*) AS n, quantile_cont(nwbv, 0.25) AS q1, quantile_cont(nwbv, 0.5) AS median,
             quantile_cont(nwbv, 0.75) AS q3 FROM v GROUP BY cohort),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.cohort, f.n::BIGINT AS n, f.q1, f.median, f.q3,
       min(CASE WHEN v.nwbv >= f.lo THEN v.nwbv END) AS lower_whisker,
       max(CASE WHEN v.nwbv <= f.hi THEN v.nwbv END) AS upper_whisker,
       count(CASE WHEN v.nwbv < f.lo OR v.nwbv > f.hi THEN 1 END)::BIGINT AS n_outliers
FROM f JOIN v USING (cohort) GROUP BY f.cohort, f.n, f.q1, f.median, f.q3
"""


def approx_box_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of nwbv per cohort from a mergeable sketch (rank error <= n/10000)."""
    return S.approx_quartiles(visits(spark, base_dir, ["cohort", "nwbv"]), "nwbv", "cohort", accuracy=10000)


def visit_pair_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """20 x 20 bin counts and means of age against nwbv per cohort."""
    v = visits(spark, base_dir, ["cohort", "age", "nwbv"])
    return S.pair_density(v, "age", "nwbv", "cohort", 20, prefix=("age", "nwbv"))


VISIT_PAIR_DENSITY_SQL = """
WITH v AS (SELECT DISTINCT * FROM visits),
r AS (SELECT min(age) AS alo, max(age) AS ahi, min(nwbv) AS nlo, max(nwbv) AS nhi FROM v),
b AS (SELECT v.cohort, v.age, v.nwbv,
        CASE WHEN r.ahi = r.alo THEN 0 WHEN v.age = r.ahi THEN 19 ELSE floor(20 * (v.age - r.alo) / (r.ahi - r.alo)) END AS age_bin,
        CASE WHEN r.nhi = r.nlo THEN 0 WHEN v.nwbv = r.nhi THEN 19 ELSE floor(20 * (v.nwbv - r.nlo) / (r.nhi - r.nlo)) END AS nwbv_bin
      FROM v, r WHERE v.age IS NOT NULL AND v.nwbv IS NOT NULL)
SELECT cohort, age_bin::INTEGER AS age_bin, nwbv_bin::INTEGER AS nwbv_bin, count(*)::BIGINT AS n,
       avg(age) AS mean_age, avg(nwbv) AS mean_nwbv FROM b GROUP BY ALL
"""


def visit_pair_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole pair plot of the visit table as numbers: 20 x 20 bins of every pair of numeric columns per cohort."""
    return S.pair_panel(visits(spark, base_dir, ["cohort", *VISIT_NUMERIC]), VISIT_NUMERIC, "cohort")


VISIT_PAIR_PANEL_SQL = """
WITH v AS (SELECT row_number() OVER () AS k, * FROM (SELECT DISTINCT * FROM visits)),
l AS (""" + "\nUNION ALL ".join(f"SELECT k, cohort, {i} AS o, '{c}' AS name, {c}::DOUBLE AS x FROM v WHERE {c} IS NOT NULL"
                                 for i, c in enumerate(VISIT_NUMERIC)) + """),
r AS (SELECT name, min(x) AS lo, max(x) AS hi FROM l GROUP BY name),
b AS (SELECT l.*, (CASE WHEN hi = lo THEN 0 WHEN x = hi THEN 19 ELSE floor(20 * (x - lo) / (hi - lo)) END)::INTEGER AS bin FROM l JOIN r USING (name))
SELECT a.name AS x, c.name AS y, a.cohort, a.bin AS x_bin, c.bin AS y_bin, count(*)::BIGINT AS n, avg(a.x) AS mean_x, avg(c.x) AS mean_y
FROM b a JOIN b c ON a.k = c.k AND a.o <= c.o GROUP BY ALL
"""


def visit_group_ellipse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centroid and covariance ellipse of age against nwbv per clinical rating."""
    v = visits(spark, base_dir, ["cdr", "age", "nwbv"])
    return S.group_ellipse(v, "age", "nwbv", "cdr", names=("age", "nwbv"))


VISIT_GROUP_ELLIPSE_SQL = """
WITH v AS (SELECT DISTINCT * FROM visits),
g AS (SELECT cdr, count(*) AS n, avg(age) AS mean_age, avg(nwbv) AS mean_nwbv, var_samp(age) AS a,
             var_samp(nwbv) AS c, covar_samp(age, nwbv) AS b FROM v GROUP BY cdr),
h AS (SELECT *, sqrt(((a - c) / 2) * ((a - c) / 2) + b * b) AS half FROM g)
SELECT cdr, n::BIGINT AS n, mean_age, mean_nwbv,
       CASE WHEN n >= 2 THEN a END AS var_age, CASE WHEN n >= 2 THEN c END AS var_nwbv, CASE WHEN n >= 2 THEN b END AS cov,
       CASE WHEN n >= 2 THEN sqrt(greatest((a + c) / 2 + half, 0)) END AS major_sd,
       CASE WHEN n >= 2 THEN sqrt(greatest((a + c) / 2 - half, 0)) END AS minor_sd,
       CASE WHEN n >= 2 AND half > 0 THEN 0.5 * atan2(2 * b, a - c) END AS angle
FROM h
"""


# ---------------------------------------------------------------------------------------------
# Tests


def shapiro_wilk_by_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shapiro-Wilk W and p of baseline nwbv within each cohort."""
    return shapiro_wilk(baseline(visits(spark, base_dir, ["visit", "cohort", "nwbv"])), "nwbv", "cohort")


def welch_anova_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Welch one-way ANOVA of baseline nwbv across cohorts."""
    b = baseline(visits(spark, base_dir, ["visit", "cohort", "nwbv"]))
    return I.welch_anova(I.group_moments(b, "nwbv", "cohort"))


def trend_anova_by_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Welch one-way ANOVA of yearly atrophy rates across cohorts."""
    return I.welch_anova(I.group_moments(subject_rates(visits(spark, base_dir, ["subject_id", "cohort", "mr_delay", "nwbv"])), "rate", "cohort"))


def welch_t_test_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Welch t test of yearly atrophy rate, Demented against Nondemented, with a 95% interval."""
    m = I.group_moments(subject_rates(visits(spark, base_dir, ["subject_id", "cohort", "mr_delay", "nwbv"])), "rate", "cohort")
    return I.welch_t_test(m, "cohort", "Demented", "Nondemented")


def pairwise_bonferroni_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Welch t tests of yearly atrophy rate for every cohort pair, Bonferroni-corrected."""
    m = I.group_moments(subject_rates(visits(spark, base_dir, ["subject_id", "cohort", "mr_delay", "nwbv"])), "rate", "cohort")
    return I.pairwise_welch(m, "cohort", 0.05)


def adjusted_atrophy_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Do demented subjects lose brain volume faster even after allowing for age, sex and education?

    Regression of the yearly rate; both cohorts are compared with Nondemented. Fails without a unique solution.
    """
    rows = subject_model_rows(visits(spark, base_dir)).filter(F.col("cohort").isin("Nondemented", "Converted", "Demented"))
    coded = rows.select("rate", *[(F.col("cohort") == c).cast("int").alias(c.lower()) for c in ("Converted", "Demented")], "age",
                        (F.col("sex") == "M").cast("int").alias("sex_m"), "educ")
    return I.multiple_regression(coded, "rate", ["converted", "demented", "age", "sex_m", "educ"])


def dementia_free_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long do subjects who start without dementia stay free of it? Kaplan-Meier curve per sex.

    A subject ends on the first day with a rating above 0 (an event) or on its last day (left early).
    """
    v = visits(spark, base_dir, ["subject_id", "sex", "mr_delay", "cdr"])
    # The first day with its highest rating, the first day with dementia and the last day, in one aggregate.
    subjects = v.groupBy("subject_id", "sex").agg(
        F.min(F.struct("mr_delay", (-F.col("cdr")).alias("low"))).alias("_start"),
        F.min(F.when(F.col("cdr") > 0, F.col("mr_delay"))).alias("_event"), F.max("mr_delay").alias("_last")).filter("_start.low = 0")
    day = (F.coalesce("_event", "_last") - F.col("_start.mr_delay")).alias("day")
    days = subjects.groupBy("sex", day).agg(F.count(F.lit(1)).alias("_ended"), F.count("_event").alias("n_events"))
    # At most one row per sex and day of the study.
    so_far = Window.partitionBy("sex").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy("sex").orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    risk = days.withColumn("n_at_risk", F.sum("_ended").over(later))
    left = F.col("n_at_risk") - F.col("n_events")
    none_left = F.max((left == 0).cast("int")).over(so_far) == 1
    survival = F.when(none_left, 0.0).otherwise(F.exp(F.sum(F.log(F.try_divide(left, F.col("n_at_risk")))).over(so_far)))
    spread = F.sqrt(F.sum(F.try_divide("n_events", F.col("n_at_risk") * left)).over(so_far))
    out = risk.withColumn("survival", survival).withColumn("std_error", F.when(F.col("survival") > 0, F.col("survival") * spread))
    return out.filter("n_events > 0").select("sex", "day", "n_at_risk", "n_events", "survival", "std_error")


DEMENTIA_FREE_SURVIVAL_SQL = """
WITH v AS (SELECT DISTINCT * FROM visits), s AS (SELECT subject_id, sex, min(mr_delay) AS start FROM v GROUP BY ALL),
f AS (SELECT v.subject_id, v.sex, max(CASE WHEN mr_delay = start THEN cdr END) AS first_cdr,
             coalesce(min(CASE WHEN cdr > 0 THEN mr_delay END), max(mr_delay)) - min(start) AS day, max(cdr) > 0 AS event
      FROM v JOIN s USING (subject_id, sex) GROUP BY ALL HAVING first_cdr = 0),
e AS (SELECT sex, day, count(*) AS n_events FROM f WHERE event GROUP BY ALL),
r AS (SELECT e.*, (SELECT count(*) FROM f WHERE f.sex = e.sex AND f.day >= e.day) AS n_at_risk FROM e),
k AS (SELECT *, product(1 - n_events / n_at_risk) OVER w AS survival,
             sum(CASE WHEN n_at_risk > n_events THEN n_events / (n_at_risk * (n_at_risk - n_events)) END) OVER w AS spread
      FROM r WINDOW w AS (PARTITION BY sex ORDER BY day))
SELECT sex, day, n_at_risk, n_events, survival, CASE WHEN survival > 0 THEN survival * sqrt(spread) END AS std_error FROM k
"""


def ols_summary(df: DataFrame, y: str, x: str) -> DataFrame:
    """Simple regression summary: coefficients, errors, t, p, R^2, F and residual quantiles.

    Two passes: one aggregate for the fit, then one for the residual quantiles against
    the (single-row) fitted line.
    """
    from trialframe.functions import distributions as D
    d = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    fit = d.agg(F.count(F.lit(1)).alias("n"), F.regr_sxx(F.col(y), F.col(x)).alias("sxx"),
                F.regr_sxy(F.col(y), F.col(x)).alias("sxy"), F.regr_syy(F.col(y), F.col(x)).alias("syy"),
                F.avg(x).alias("mx"), F.avg(y).alias("my"))
    b = F.try_divide(F.col("sxy"), F.col("sxx"))
    fit = fit.withColumn("slope", b).withColumn("intercept", F.col("my") - F.col("slope") * F.col("mx"))
    resid = F.col(y) - (F.col("intercept") + F.col("slope") * F.col(x))
    # The fitted line is a single row, so broadcasting it is bounded.
    r = d.crossJoin(F.broadcast(fit.select("intercept", "slope"))).select(resid.alias("_resid"))
    q = S.exact_quantiles(r, "_resid", (0.0, 0.25, 0.5, 0.75, 1.0)).agg(F.first("_q").alias("_q"))  # one row, also without residuals
    rss = r.agg(F.sum(F.col("_resid") * F.col("_resid")).alias("rss"))
    out = fit.crossJoin(q).crossJoin(rss)
    dof = F.col("n") - 2
    sigma2 = F.when(dof > 0, F.col("rss") / dof)
    se_slope = F.sqrt(F.try_divide(sigma2, F.col("sxx")))
    se_int = F.sqrt(sigma2 * (F.try_divide(F.lit(1.0), F.col("n")) + F.try_divide(F.col("mx") ** 2, F.col("sxx"))))
    out = (out.withColumn("se_slope", se_slope).withColumn("se_intercept", se_int)
           .withColumn("t_slope", F.try_divide(F.col("slope"), F.col("se_slope"))))
    return out.select(F.col("n").cast("bigint").alias("n"), "intercept", "slope", "se_intercept", "se_slope",
                      "t_slope", D.t_two_sided_p(F.col("t_slope"), dof).alias("p_slope"),
                      (1 - F.try_divide(F.col("rss"), F.col("syy"))).alias("r2"),
                      (F.col("t_slope") * F.col("t_slope")).alias("f"),
                      F.get("_q", F.lit(0)).alias("resid_min"), F.get("_q", F.lit(1)).alias("resid_q1"),
                      F.get("_q", F.lit(2)).alias("resid_median"), F.get("_q", F.lit(3)).alias("resid_q3"),
                      F.get("_q", F.lit(4)).alias("resid_max"))


def ols_summary_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regression of baseline nwbv on age with coefficient tests and residual quartiles."""
    return ols_summary(baseline(visits(spark, base_dir, ["visit", "age", "nwbv"])), "nwbv", "age")


def pearson_test_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation test of baseline nwbv against age with a Fisher 95% interval."""
    b = baseline(visits(spark, base_dir, ["visit", "age", "nwbv"])).filter(
        F.col("age").isNotNull() & F.col("nwbv").isNotNull())
    return I.pearson_test(b, "age", "nwbv")


def visit_corr_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairwise-deletion Pearson matrix of the ten numeric visit columns (100 rows)."""
    return A.corr_matrix(visits(spark, base_dir, VISIT_NUMERIC), VISIT_NUMERIC)


def visit_corr_by_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same matrix within each cohort, in one aggregate."""
    return A.corr_matrix(visits(spark, base_dir, ["cohort", *VISIT_NUMERIC]), VISIT_NUMERIC, by=["cohort"])


def _corr_sql(by: str | None) -> str:
    sel = []
    for x in VISIT_NUMERIC:
        for y in VISIT_NUMERIC:
            r = (f"CASE WHEN regr_sxx({y}, {x}) * regr_syy({y}, {x}) > 0 THEN "
                 f"{'1.0' if x == y else f'regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x}))'} END")
            g = f"{by}, " if by else ""
            sel.append(f"SELECT {g}'{x}' AS x, '{y}' AS y, regr_count({y}, {x})::BIGINT AS n, {r} AS corr FROM v"
                       + (f" GROUP BY {by}" if by else ""))
    return "WITH v AS (SELECT DISTINCT * FROM visits)\n" + "\nUNION ALL\n".join(sel)


VISIT_CORR_MATRIX_SQL = _corr_sql(None)
VISIT_CORR_BY_COHORT_SQL = _corr_sql("cohort")
