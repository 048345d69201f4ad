"""Compare a Spark result with DuckDB running reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["animals", "recordings", "lfp_samples", "cue_events", "trial_reviews", "cue_features", "visits",
          "nuclei"]


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple, dict)) and pd.isna(x)) else x) for x in rec))
    # Rounding serves the order alone, so that values that differ in their last digits stay in line.
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), 0 if x is None else _rounded(x)) for x in r))


def _rounded(x):
    return float(f"{round(x, 6):.9g}") if isinstance(x, float) and math.isfinite(x) else x


def assert_same(spark_df, base_dir: str, sql: str, rel_tol: float = 1e-6):
    got = spark_df.toPandas()
    exp = duck(base_dir, sql)
    cols = list(got.columns)
    assert list(exp.columns) == cols, (list(exp.columns), cols)
    a, b = rows(got, cols), rows(exp, cols)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-6), (ra, rb)
            else:
                assert x == y, (ra, rb)
