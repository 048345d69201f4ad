"""Pairwise-deletion co-moments of many columns, aggregated once per task.

For p columns a correlation matrix needs, per pair, the count and sums over the rows where
both values are present. Written as SQL aggregates that is ~2p^2 aggregate buffers per
row; here each task computes the same numbers for its rows as a few masked matrix
products (numpy), adds them up over its batches, emits one small row per (group, pair), and Spark merges the partials
with plain sums. Values are shifted by a global centre first so the sums stay accurate.
Per-pair minimum and maximum detect exactly constant columns.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STATS = ["n", "sx", "sy", "sxx", "syy", "sxy", "xmin", "xmax", "ymin", "ymax"]
_MERGE = {"xmin": np.minimum, "ymin": np.minimum, "xmax": np.maximum, "ymax": np.maximum}


def _pair_stats(X: np.ndarray, chunk: int = 2048) -> dict[str, np.ndarray]:
    M = ~np.isnan(X)
    Z = np.where(M, X, 0.0)
    Mf = M.astype(float)
    n = Mf.T @ Mf
    sx = Z.T @ Mf
    sxx = (Z * Z).T @ Mf
    sxy = Z.T @ Z
    p = X.shape[1]
    mn = np.full((p, p), np.inf)
    mx = np.full((p, p), -np.inf)
    for a in range(0, len(X), chunk):
        x, m = X[a:a + chunk], M[a:a + chunk]
        both = m[:, :, None] & m[:, None, :]
        xi = x[:, :, None]
        mn = np.minimum(mn, np.where(both, xi, np.inf).min(axis=0))
        mx = np.maximum(mx, np.where(both, xi, -np.inf).max(axis=0))
    return {"n": n, "sx": sx, "sy": sx.T, "sxx": sxx, "syy": sxx.T, "sxy": sxy,
            "xmin": mn, "xmax": mx, "ymin": mn.T, "ymax": mx.T}


def _partials(cols: list[str], by: list[str], centre: np.ndarray):
    p = len(cols)
    iu, ju = np.triu_indices(p)

    def run(batches):
        sums: dict = {}
        for pdf in batches:
            for key, g in (pdf.groupby(by, dropna=False, sort=False) if by else [((), pdf)]):
                if g.empty:
                    continue
                new = _pair_stats(g[cols].to_numpy(dtype=float) - centre[None, :])
                # A missing key is NaN, which differs from itself.
                key = tuple(None if pd.isna(k) else k for k in (key if isinstance(key, tuple) else (key,)))
                old = sums.get(key)
                sums[key] = new if old is None else {s: _MERGE.get(s, np.add)(old[s], new[s]) for s in _STATS}
        for key, stats in sums.items():
            part = {"i": iu.astype(np.int32), "j": ju.astype(np.int32), **{s: stats[s][iu, ju] for s in _STATS}}
            yield pd.DataFrame({**{b: [k] * len(iu) for b, k in zip(by, key)}, **part})
    return run


def pairwise_corr(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """Pearson correlation with pairwise deletion: by..., x, y, n, corr for every ordered pair.

    corr is null when fewer than two rows hold both values or either is constant on them.
    """
    by = list(by or [])
    d = df.select(*by, *[F.col(c).cast("double").alias(c) for c in cols])
    centre_row = d.agg(*[F.avg(c).alias(c) for c in cols]).first()
    centre = np.array([centre_row[c] if centre_row[c] is not None else 0.0 for c in cols], dtype=float)
    key_fields = [f for f in d.schema.fields if f.name in by]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in key_fields]
                       + ["i int", "j int"] + [f"{s} double" for s in _STATS])
    part = d.mapInPandas(_partials(cols, by, centre), schema)
    agg = part.groupBy(*by, "i", "j").agg(
        *[F.sum(s).alias(s) for s in ("n", "sx", "sy", "sxx", "syy", "sxy")],
        F.min("xmin").alias("xmin"), F.max("xmax").alias("xmax"),
        F.min("ymin").alias("ymin"), F.max("ymax").alias("ymax"))
    n = F.col("n")
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vy = F.col("syy") - F.col("sy") * F.col("sy") / n
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / n
    ok = (n >= 2) & (F.col("xmax") > F.col("xmin")) & (F.col("ymax") > F.col("ymin"))
    r = F.when(ok, F.when(F.col("i") == F.col("j"), F.lit(1.0))
               .otherwise(F.least(F.lit(1.0), F.greatest(F.lit(-1.0),
                                                     F.try_divide(cxy, F.sqrt(F.greatest(vx * vy, F.lit(0.0))))))))
    names = F.array(*[F.lit(c) for c in cols])
    agg = agg.select(*by, "i", "j", n.cast("bigint").alias("n"), r.alias("corr"))
    fwd = F.struct(F.col("i").alias("a"), F.col("j").alias("b"))
    rev = F.struct(F.col("j").alias("a"), F.col("i").alias("b"))
    orders = F.when(F.col("i") == F.col("j"), F.array(fwd)).otherwise(F.array(fwd, rev))
    both = agg.select(*by, F.explode(orders).alias("_o"), "n", "corr")
    return both.select(*by, F.element_at(names, F.col("_o.a") + 1).alias("x"),
                       F.element_at(names, F.col("_o.b") + 1).alias("y"), "n", "corr")
