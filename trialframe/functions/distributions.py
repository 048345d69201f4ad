"""Distribution tails and quantiles as Spark column expressions.

Spark SQL has no incomplete beta or inverse error function, but it ships Apache Commons
Math, whose static special functions ``reflect`` can call on the executors. Everything here
stays a lazy column expression, so p-values are computed next to the aggregates that feed
them and no row travels to the driver. Quantiles without a closed form are found by
bisection inside one ``aggregate`` higher-order function.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"

SQRT2 = math.sqrt(2.0)


def _c(x) -> Column:
    """A Column as is, a string as a column name, anything else as a literal."""
    if isinstance(x, Column):
        return x
    return F.col(x) if isinstance(x, str) else F.lit(x)


def _all_set(*cols: Column) -> Column:
    cond = None
    for c in cols:
        ok = c.isNotNull() & ~F.isnan(c)
        cond = ok if cond is None else cond & ok
    return cond


def regularized_beta(x, a, b) -> Column:
    """I(x; a, b); null when any argument is null or out of range."""
    x, a, b = _c(x).cast("double"), _c(a).cast("double"), _c(b).cast("double")
    call = F.call_function("reflect", F.lit(_BETA), F.lit("regularizedBeta"), x, a, b).cast("double")
    ok = _all_set(x, a, b) & (a > 0) & (b > 0) & (x >= 0) & (x <= 1)
    return F.when(ok, call)


def t_two_sided_p(t, df) -> Column:
    """Two-sided Student t tail probability P(|T| >= |t|) with ``df`` degrees of freedom."""
    t, df = _c(t).cast("double"), _c(df).cast("double")
    return F.when(_all_set(t, df) & (df > 0),
                  regularized_beta(df / (df + t * t), df / 2.0, F.lit(0.5)))


def f_upper_tail(f, d1, d2) -> Column:
    """P(F >= f) for the F distribution with ``d1`` and ``d2`` degrees of freedom."""
    f, d1, d2 = _c(f).cast("double"), _c(d1).cast("double"), _c(d2).cast("double")
    return F.when(_all_set(f, d1, d2) & (d1 > 0) & (d2 > 0) & (f >= 0),
                  regularized_beta(d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0))


def normal_quantile(p) -> Column:
    """Standard normal quantile; null outside (0, 1)."""
    p = _c(p).cast("double")
    call = F.call_function("reflect", F.lit(_ERF), F.lit("erfInv"), 2.0 * p - 1.0).cast("double")
    return F.when(_all_set(p) & (p > 0) & (p < 1), F.lit(SQRT2) * call)


def normal_upper_tail(z) -> Column:
    """P(Z >= z) for a standard normal Z."""
    z = _c(z).cast("double")
    call = F.call_function("reflect", F.lit(_ERF), F.lit("erfc"), z / SQRT2).cast("double")
    return F.when(_all_set(z), 0.5 * call)


def normal_cdf(z) -> Column:
    z = _c(z).cast("double")
    call = F.call_function("reflect", F.lit(_ERF), F.lit("erfc"), -z / SQRT2).cast("double")
    return F.when(_all_set(z), 0.5 * call)


def _bisect(lo: float, hi: float, below_sql: str, iters: int = 64) -> str:
    """SQL that bisects on [lo, hi] for the point where ``below_sql(m)`` turns false.

    ``below_sql`` is a template with ``{m}`` for the midpoint; it must be true left of the root.
    """
    m = "((acc.lo + acc.hi) / 2D)"
    cond = below_sql.format(m=m)
    return (f"aggregate(sequence(1, {iters}), named_struct('lo', {lo!r}D, 'hi', {hi!r}D), "
            f"(acc, i) -> if({cond}, named_struct('lo', {m}, 'hi', acc.hi), named_struct('lo', acc.lo, 'hi', {m})), "
            f"acc -> (acc.lo + acc.hi) / 2D)")


def t_quantile(p: float, df_col: str) -> Column:
    """Upper quantile q with P(T <= q) = p (p > 0.5) of Student t, df from column ``df_col``.

    Solved by bisection on [0, 1e4]; 64 halvings give full double precision for any df >= 1.
    """
    cdf = (f"(1D - 0.5D * cast(reflect('{_BETA}', 'regularizedBeta', "
           f"`{df_col}` / (`{df_col}` + {{m}} * {{m}}), `{df_col}` / 2D, 0.5D) as double))")
    sql = _bisect(0.0, 1e4, cdf + f" < {p!r}D")
    d = F.col(df_col).cast("double")
    return F.when(_all_set(d) & (d > 0), F.expr(sql))


def beta_quantile(p: float, a_col: str, b_col: str) -> Column:
    """x with I(x; a, b) = p, from columns ``a_col`` and ``b_col`` (both > 0)."""
    cdf = f"cast(reflect('{_BETA}', 'regularizedBeta', {{m}}, cast(`{a_col}` as double), cast(`{b_col}` as double)) as double)"
    sql = _bisect(0.0, 1.0, cdf + f" < {p!r}D")
    a, b = F.col(a_col).cast("double"), F.col(b_col).cast("double")
    return F.when(_all_set(a, b) & (a > 0) & (b > 0), F.expr(sql))
