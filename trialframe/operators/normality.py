"""Shapiro-Wilk normality test per group (Royston 1995, algorithm AS R94), as Spark expressions.

Each value gets its rank from :func:`trialframe.operators.summaries.ranked_values`; the
weights depend only on the rank, the group size and the sum of squared normal scores, so
W is two aggregates and a join, with no Python worker involved.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialframe.functions import distributions as D
from trialframe.operators.summaries import ranked_values

# Polynomial coefficients of AS R94 (Royston 1995), lowest order first.
C1 = [0.0, 0.221157, -0.147981, -2.07119, 4.434685, -2.706056]
C2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
C3 = [0.544, -0.39978, 0.025054, -6.714e-4]
C4 = [1.3822, -0.77857, 0.062767, -0.0020322]
C5 = [-1.5861, -0.31082, -0.083751, 0.0038915]
C6 = [-0.4803, -0.082676, 0.0030302]
G = [-2.273, 0.459]


def _poly(cs: list[float], x: Column) -> Column:
    out = F.lit(cs[-1])
    for c in reversed(cs[:-1]):
        out = out * x + F.lit(c)
    return out


def _m(j: Column, n: Column) -> Column:
    return D.normal_quantile((j - 0.375) / (n + 0.25))


def shapiro_wilk(df: DataFrame, col: str, by: str, max_p_n: int = 5000) -> DataFrame:
    """(by, n, w, p) per group. w and p are null for n < 3 or constant values; p is null above ``max_p_n``."""
    ranks = ranked_values(df, by, col)
    n = F.col("n").cast("double")
    ranks = ranks.withColumn("_mi", _m(F.col("i").cast("double"), n))
    stats = (df.filter(F.col(col).isNotNull()).groupBy(by)
             .agg(F.var_samp(col).alias("_var"), F.min(col).alias("_lo"), F.max(col).alias("_hi")))
    s2 = ranks.groupBy(by).agg(F.sum(F.col("_mi") * F.col("_mi")).alias("_summ2"),
                               F.max("n").cast("double").alias("_n"))
    g = stats.join(s2, by)
    nn = F.col("_n")
    rsn = 1.0 / F.sqrt(nn)
    m1, m2 = _m(F.lit(1.0), nn), _m(F.lit(2.0), nn)
    ss = F.sqrt(F.col("_summ2"))
    a1 = _poly(C1, rsn) - F.try_divide(m1, ss)
    a2 = F.try_divide(-m2, ss) + _poly(C2, rsn)
    fac_big = F.sqrt(F.try_divide(F.col("_summ2") - 2 * m1 * m1 - 2 * m2 * m2, 1 - 2 * F.col("_a1") ** 2 - 2 * F.col("_a2") ** 2))
    fac_small = F.sqrt(F.try_divide(F.col("_summ2") - 2 * m1 * m1, 1 - 2 * F.col("_a1") ** 2))
    g = (g.withColumn("_a1", a1).withColumn("_a2", a2)
         .withColumn("_fac", F.when(F.col("_n") > 5, fac_big).otherwise(fac_small)))
    # Coefficient of each rank: antisymmetric around the middle, extremes from the polynomials.
    j = F.least(F.col("i"), F.col("n") + 1 - F.col("i")).cast("double")
    sign = F.signum(F.col("i") - (F.col("n") + 1 - F.col("i")))
    mag = (F.when(F.col("n") == 3, F.lit(math.sqrt(0.5)))
           .when(j == 1, F.col("_a1"))
           .when((j == 2) & (F.col("n") > 5), F.col("_a2"))
           .otherwise(F.try_divide(-_m(j, F.col("n").cast("double")), F.col("_fac"))))
    # The weight is projected first: the quantile call is opaque to the optimiser and may not sit inside an aggregate.
    num = (ranks.join(g.select(by, "_a1", "_a2", "_fac"), by)
           .withColumn("_term", sign * mag * F.col("sample"))
           .groupBy(by).agg(F.sum("_term").alias("_num")))
    res = g.join(num, by)
    ssx = F.col("_var") * (F.col("_n") - 1)
    valid = (F.col("_n") >= 3) & (F.col("_hi") > F.col("_lo"))
    w = F.when(valid, F.least(F.lit(1.0), F.try_divide(F.col("_num") * F.col("_num"), ssx)))
    res = res.withColumn("w", w)
    w1 = 1 - F.col("w")
    y = F.log(w1)
    an = F.col("_n")
    gamma = _poly(G, an)
    y_small = -F.log(gamma - y)
    p_small = F.when(y >= gamma, F.lit(1e-99)).otherwise(
        D.normal_upper_tail((y_small - _poly(C3, an)) / F.exp(_poly(C4, an))))
    xx = F.log(an)
    p_big = D.normal_upper_tail((y - _poly(C5, xx)) / F.exp(_poly(C6, xx)))
    p3 = F.greatest(F.lit(0.0), 6 / math.pi * (F.asin(F.sqrt(F.col("w"))) - math.pi / 3))
    p = (F.when(F.col("w").isNull() | (an > max_p_n), F.lit(None).cast("double"))
         .when(an == 3, p3)
         .when(w1 <= 0, F.lit(1.0))
         .when(an <= 11, p_small)
         .otherwise(p_big))
    return res.select(by, F.col("_n").cast("bigint").alias("n"), "w", p.alias("p"))
