"""Grouped aggregates: RMS, medians, correlation matrices, imputation, cross-tabulation.

All of these are single aggregates with map-side partial aggregation; wide outputs are
produced from one aggregated row per group with ``inline`` instead of re-scanning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_rms(df: DataFrame, by: list[str], col: str, name: str = "rms") -> DataFrame:
    """sqrt(mean(x^2)) of the non-null values per group."""
    return df.groupBy(*by).agg(F.sqrt(F.avg(F.col(col) * F.col(col))).alias(name))


def group_median(df: DataFrame, by: list[str], col: str, name: str = "median") -> DataFrame:
    """Exact median per group (mean of the middle two for even counts).

    Spark's ``median`` keeps a value -> count map per group and merges partial maps, so a
    group with few distinct values (quantised signals, ratings) stays small however many
    rows it has.
    """
    return df.groupBy(*by).agg(F.median(col).alias(name))


def corr_expr(x: str, y: str) -> tuple[Column, Column]:
    """(n, corr) over rows where both columns are set; corr is null for n < 2 or zero variance."""
    cx, cy = F.col(x).cast("double"), F.col(y).cast("double")
    n = F.regr_count(cy, cx)
    r = F.try_divide(F.regr_sxy(cy, cx), F.sqrt(F.regr_sxx(cy, cx) * F.regr_syy(cy, cx)))
    return n, r


def corr_matrix(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """Pearson matrix with pairwise deletion: one row per (group, x, y) ordered pair, x = y included.

    Columns: by..., x, y, n, corr. Partial co-moments are computed once per task
    (:mod:`trialframe.operators.moments`) and merged with sums, one row per pair and group.
    """
    from trialframe.operators.moments import pairwise_corr
    return pairwise_corr(df, cols, by)


def impute_group_median(df: DataFrame, targets: dict[str, str], complete_cols: list[str],
                        suffix: str = "") -> DataFrame:
    """Fill nulls of each target column with the median over complete rows sharing the group value.

    ``targets`` maps a column to fill to the column that defines its group. A row is complete
    when every column of ``complete_cols`` is set. Present values never change; a fill stays
    null when no complete row shares the group. The filled column is cast to double and
    written to ``<target><suffix>``.
    """
    complete = None
    for c in complete_cols:
        complete = F.col(c).isNotNull() if complete is None else complete & F.col(c).isNotNull()
    out = df
    for target, group in targets.items():
        med = (df.filter(complete).groupBy(group)
               .agg(F.median(F.col(target).cast("double")).alias(f"_med_{target}")))
        # One row per group value; the join is planned with runtime size statistics (AQE).
        out = (out.join(med, on=group, how="left")
               .withColumn(f"{target}{suffix}", F.coalesce(F.col(target).cast("double"), F.col(f"_med_{target}")))
               .drop(f"_med_{target}"))
    return out


def crosstab_full(df: DataFrame, row: str, col: str, levels: DataFrame | None = None) -> DataFrame:
    """Counts of every (row, col) pair over the union of observed levels, zero cells included."""
    counts = df.groupBy(row, col).agg(F.count(F.lit(1)).alias("n"))
    if levels is None:
        levels = df.select(F.col(row).alias("_l")).union(df.select(F.col(col).alias("_l"))).distinct()
    lv = levels.groupBy().agg(F.collect_set("_l").alias("_ls"))
    grid = lv.select(F.explode("_ls").alias(row), F.col("_ls")).select(row, F.explode("_ls").alias(col))
    return (grid.join(counts, [row, col], "left")
            .select(row, col, F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def dedup_last(df: DataFrame, key: list[str], order: str, value_cols: list[str]) -> DataFrame:
    """For a repeated key keep the values of the row with the largest ``order`` and the first order value."""
    s = F.struct(*[F.col(c) for c in value_cols])
    out = df.groupBy(*key).agg(F.max_by(s, F.col(order)).alias("_v"), F.min(order).alias(f"first_{order}"))
    return out.select(*key, f"first_{order}", "_v.*")


def merge_suffixed(a: DataFrame, b: DataFrame, on: list[str], suffixes: tuple[str, str]) -> DataFrame:
    """Inner equi-join in which columns that both sides have get a suffix."""
    both = (set(a.columns) & set(b.columns)) - set(on)
    left, right = (df.withColumnsRenamed({c: c + end for c in both}) for df, end in zip((a, b), suffixes, strict=True))
    return left.join(right, on)
