"""Hypothesis tests and simple regression as grouped aggregates.

Every test is a moment aggregate (count, mean, variance, co-moments) followed by column
expressions over the aggregated rows, so one scan feeds any number of groups and the
p-values come from :mod:`trialframe.functions.distributions` on the executors.
The moment aggregates merge partial results, so a group holding a large share of all
rows is reduced map-side before the shuffle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialframe.functions import distributions as D


def _safe_div(a: Column, b: Column) -> Column:
    return F.try_divide(a, b)


def ols_by_group(df: DataFrame, y: str, x: str, by: list[str] | str, term_name: str | None = None) -> DataFrame:
    """One least-squares line ``y = a + b*x`` per group, as tidy term rows.

    Groups need at least two distinct x values. Errors, statistics and p-values are null
    when n = 2 (no residual degrees of freedom); statistic and p are null when the error is 0.
    Rows missing x or y are ignored.
    """
    by = [by] if isinstance(by, str) else list(by)
    term_name = term_name or x
    agg = (df.groupBy(*by)
           .agg(F.regr_count(F.col(y), F.col(x)).alias("n"),
                F.regr_sxx(F.col(y), F.col(x)).alias("sxx"),
                F.regr_sxy(F.col(y), F.col(x)).alias("sxy"),
                F.regr_syy(F.col(y), F.col(x)).alias("syy"),
                F.regr_avgx(F.col(y), F.col(x)).alias("mx"),
                F.regr_avgy(F.col(y), F.col(x)).alias("my"))
           .filter(F.col("sxx") > 0))
    b = F.col("sxy") / F.col("sxx")
    rss = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    dof = F.col("n") - 2
    sigma2 = F.when(dof > 0, rss / dof)
    se_b = F.sqrt(sigma2 / F.col("sxx"))
    se_a = F.sqrt(sigma2 * (1.0 / F.col("n") + F.col("mx") * F.col("mx") / F.col("sxx")))
    est = agg.select(*by, "n", b.alias("b"), (F.col("my") - b * F.col("mx")).alias("a"),
                     se_b.alias("se_b"), se_a.alias("se_a"))
    terms = F.array(
        F.struct(F.lit("intercept").alias("term"), F.col("a").alias("estimate"), F.col("se_a").alias("std_error")),
        F.struct(F.lit(term_name).alias("term"), F.col("b").alias("estimate"), F.col("se_b").alias("std_error")))
    out = est.select(*by, "n", F.inline(terms))
    stat = F.when(F.col("std_error") > 0, F.col("estimate") / F.col("std_error"))
    return (out.withColumn("statistic", stat)
            .withColumn("p_value", D.t_two_sided_p(F.col("statistic"), F.col("n") - 2))
            .select(*by, "term", "estimate", "std_error", "statistic", "p_value"))


def ols_slopes(df: DataFrame, y: str, x: str, by: list[str] | str) -> DataFrame:
    """Slope of ``y`` on ``x`` per group with at least two distinct x values: (by..., n, slope)."""
    by = [by] if isinstance(by, str) else list(by)
    return (df.groupBy(*by)
            .agg(F.regr_count(F.col(y), F.col(x)).alias("n"),
                 F.regr_sxx(F.col(y), F.col(x)).alias("sxx"),
                 F.regr_sxy(F.col(y), F.col(x)).alias("sxy"))
            .filter(F.col("sxx") > 0)
            .select(*by, "n", (F.col("sxy") / F.col("sxx")).alias("slope")))


def group_moments(df: DataFrame, value: str, group: str) -> DataFrame:
    """(group, n, mean, var) of the non-null values of ``value`` per group; var divides by n - 1."""
    return (df.filter(F.col(value).isNotNull())
            .groupBy(group)
            .agg(F.count(value).alias("n"), F.avg(value).alias("mean"), F.var_samp(value).alias("var")))


def welch_columns(na: Column, ma: Column, va: Column, nb: Column, mb: Column, vb: Column):
    """(defined, standard error, t, df) of Welch's test from counts, means and variances; null where undefined."""
    ua, ub = va / na, vb / nb
    ok = (na >= 2) & (nb >= 2) & ~((va == 0) & (vb == 0))
    se = F.sqrt(ua + ub)
    t = F.when(ok, (ma - mb) / se)
    dof = F.when(ok, (ua + ub) * (ua + ub) / (ua * ua / (na - 1) + ub * ub / (nb - 1)))
    return ok, se, t, dof


def welch_t_test(moments: DataFrame, group: str, a: str, b: str, conf: float = 0.95) -> DataFrame:
    """Two-sided unequal-variance t test of group ``a`` against ``b`` from :func:`group_moments`.

    One row: n_a, n_b, diff, t, df, p, ci_low, ci_high. Statistics are null when a group has
    fewer than two values or both variances are 0.
    """
    def pick(name: str, label: str) -> Column:
        return F.max(F.when(F.col(group) == label, F.col(name)))
    # A global aggregate always yields exactly one row, even when a group is absent.
    j = moments.agg(pick("n", a).alias("n_a"), pick("mean", a).alias("m_a"), pick("var", a).alias("v_a"),
                    pick("n", b).alias("n_b"), pick("mean", b).alias("m_b"), pick("var", b).alias("v_b"))
    ok, se, t, dof = welch_columns(F.col("n_a"), F.col("m_a"), F.col("v_a"), F.col("n_b"), F.col("m_b"), F.col("v_b"))
    out = j.select(F.coalesce(F.col("n_a"), F.lit(0)).cast("bigint").alias("n_a"),
                   F.coalesce(F.col("n_b"), F.lit(0)).cast("bigint").alias("n_b"),
                   (F.col("m_a") - F.col("m_b")).alias("diff"), t.alias("t"), dof.alias("df"), se.alias("_se"),
                   ok.alias("_ok"))
    q = D.t_quantile(0.5 + conf / 2.0, "df")
    return (out.withColumn("p", D.t_two_sided_p(F.col("t"), F.col("df")))
            .withColumn("_q", q)
            .select("n_a", "n_b", "diff", "t", "df", "p",
                    F.when(F.col("_ok"), F.col("diff") - F.col("_q") * F.col("_se")).alias("ci_low"),
                    F.when(F.col("_ok"), F.col("diff") + F.col("_q") * F.col("_se")).alias("ci_high")))


def pairwise_welch(moments: DataFrame, group: str, alpha: float = 0.05) -> DataFrame:
    """Welch t tests for every pair of groups a < b, judged against alpha / number of pairs.

    Works on the aggregated moments (one row per group), so the pair join is over groups,
    never over data rows.
    """
    a = moments.select(F.col(group).alias("cohort_a"), F.col("n").alias("n_a"), F.col("mean").alias("m_a"),
                       F.col("var").alias("v_a"))
    b = moments.select(F.col(group).alias("cohort_b"), F.col("n").alias("n_b"), F.col("mean").alias("m_b"),
                       F.col("var").alias("v_b"))
    pairs = a.join(b, F.col("cohort_a") < F.col("cohort_b"))
    ok, se, t, dof = welch_columns(F.col("n_a"), F.col("m_a"), F.col("v_a"), F.col("n_b"), F.col("m_b"), F.col("v_b"))
    k = F.count(F.lit(1)).over(_all_rows())
    out = (pairs.select("cohort_a", "cohort_b", t.alias("t"), dof.alias("df"))
           .withColumn("p", D.t_two_sided_p(F.col("t"), F.col("df")))
           .withColumn("alpha", F.lit(alpha) / k))
    return out.withColumn("significant", F.when(F.col("p").isNotNull(), F.col("p") < F.col("alpha")))


def _all_rows():
    from pyspark.sql import Window
    return Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def welch_anova(moments: DataFrame) -> DataFrame:
    """Welch's one-way ANOVA from per-group moments (n, mean, var); one row: k, f, df1, df2, p.

    Groups with n >= 2 and var > 0 take part; statistics are null when fewer than two do.
    """
    g = moments.filter((F.col("n") >= 2) & (F.col("var") > 0)).withColumn("w", F.col("n") / F.col("var"))
    s1 = g.agg(F.count(F.lit(1)).alias("k"), F.sum("w").alias("sw"), F.sum(F.col("w") * F.col("mean")).alias("swm"))
    # s1 is a single aggregated row, so broadcasting it is bounded.
    gg = g.join(F.broadcast(s1))
    gg = gg.withColumn("M", F.col("swm") / F.col("sw"))
    s2 = gg.agg(F.first("k").alias("k"),
                F.sum(F.col("w") * (F.col("mean") - F.col("M")) ** 2).alias("a"),
                F.sum((1 - F.col("w") / F.col("sw")) ** 2 / (F.col("n") - 1)).alias("lsum"))
    k = F.coalesce(F.col("k"), F.lit(0)).cast("int")
    ok = k >= 2
    L = F.col("lsum") / (k * k - 1)
    f = F.when(ok, F.col("a") / ((k - 1) * (1 + 2 * (k - 2) * L)))
    df1 = F.when(ok, (k - 1).cast("double"))
    df2 = F.when(ok, 1.0 / (3.0 * L))
    out = s2.select(k.alias("k"), f.alias("f"), df1.alias("df1"), df2.alias("df2"))
    return out.withColumn("p", D.f_upper_tail(F.col("f"), F.col("df1"), F.col("df2")))


def pearson_test(df: DataFrame, x: str, y: str, z: float = 1.959964) -> DataFrame:
    """Pearson correlation with its t test and Fisher interval; one row: n, r, t, df, p, ci_low, ci_high."""
    agg = df.agg(F.regr_count(F.col(y), F.col(x)).alias("n"),
                 F.regr_sxx(F.col(y), F.col(x)).alias("sxx"),
                 F.regr_syy(F.col(y), F.col(x)).alias("syy"),
                 F.regr_sxy(F.col(y), F.col(x)).alias("sxy"))
    n = F.col("n")
    r = F.when(n >= 2, _safe_div(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))))
    r = F.when(r.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))
    a = agg.select(n.cast("bigint").alias("n"), r.alias("r"))
    ok_t = (F.col("n") >= 3) & F.col("r").isNotNull() & (F.abs(F.col("r")) < 1)
    t = F.when(ok_t, F.col("r") * F.sqrt((F.col("n") - 2) / (1 - F.col("r") * F.col("r"))))
    # At r = 1 or -1 the interval is that single point.
    ok_ci = (F.col("n") > 3) & F.col("r").isNotNull()
    edge = F.abs(F.col("r")) >= 1
    half = F.try_divide(F.lit(z), F.sqrt(F.col("n") - 3.0))
    return (a.withColumn("t", t)
            .withColumn("df", (F.col("n") - 2).cast("double"))
            .withColumn("p", F.when(ok_t, D.t_two_sided_p(F.col("t"), F.col("df"))))
            .withColumn("ci_low", F.when(ok_ci & edge, F.col("r")).when(ok_ci, F.tanh(F.atanh(F.col("r")) - half)))
            .withColumn("ci_high", F.when(ok_ci & edge, F.col("r")).when(ok_ci, F.tanh(F.atanh(F.col("r")) + half))))


def multiple_regression(df: DataFrame, y: str, terms: list[str]) -> DataFrame:
    """Least-squares regression on several terms: term, estimate, std_error, t, p, n and r_squared per term and for the intercept.

    One aggregate of means and covariances; only these reach the driver. Rows with a null in any column are
    left out. Fails when there are too few rows or the terms are linearly dependent.
    """
    k = len(terms)
    columns = [*terms, y]
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).dropna()
    pairs = [(i, j) for i in range(k + 1) for j in range(i, k + 1)]
    found = rows.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
                     *[F.covar_samp(columns[i], columns[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    n = found["n"]
    if n < k + 2:
        raise ValueError(f"a regression on {k} terms needs {k + 2} rows, there are {n}")
    cov = np.zeros((k + 1, k + 1))
    for i, j in pairs:
        cov[i, j] = cov[j, i] = found[f"c{i}_{j}"]
    mean = np.array([found[f"m{i}"] for i in range(k + 1)])
    inner, size = cov[:k, :k], np.sqrt(np.diag(cov)[:k])
    if not size.all() or np.linalg.matrix_rank(inner / np.outer(size, size), tol=1e-10) < k:
        raise ValueError("the terms are linearly dependent, so the regression has no unique solution")
    inverse = np.linalg.inv(inner) / (n - 1)
    slopes = np.linalg.solve(inner, cov[:k, k])
    left = max(0.0, (n - 1) * (cov[k, k] - slopes @ cov[:k, k]))
    dof = n - k - 1
    spread = np.array([1 / n + mean[:k] @ inverse @ mean[:k], *np.diag(inverse)])
    error = np.sqrt(left / dof * spread)
    fit = 1 - left / ((n - 1) * cov[k, k]) if cov[k, k] > 0 else None
    out = df.sparkSession.createDataFrame(
        [(t, float(b), float(e), n, None if fit is None else float(fit)) for t, b, e in
         zip(["intercept", *terms], [mean[k] - slopes @ mean[:k], *slopes], error, strict=True)],
        "term string, estimate double, std_error double, n long, r_squared double")
    return out.withColumn("t", F.try_divide("estimate", "std_error")).select(
        "term", "estimate", "std_error", "t", D.t_two_sided_p(F.col("t"), F.lit(dof)).alias("p"), "n", "r_squared")
