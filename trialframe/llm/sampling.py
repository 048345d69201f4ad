"""Bounded, repeatable samples of labelled rows for training classifiers.

Only training uses these samples. Applying a model always covers whole tables and whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bounded_rows(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """The rows whose hashed key falls in a label's share; about 1.5 * ``per_label`` rows of each label.

    Adds ``_place``, the hash that ``whole_texts`` sorts by.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect() if r[0] is not None}
    whole = float(1 << 53)
    share: Column = F.lit(None).cast("double")
    if counts:
        share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, 1.5 * per_label / n) * whole)]),
                             F.col(label))
    return (rows.withColumn("_place", F.xxhash64(key, F.lit(3)).bitwiseAND(F.lit((1 << 53) - 1)))
            .filter(F.col(label).isNotNull() & (F.col("_place") < share)))


def whole_texts(rows: DataFrame, text: str, label: str, characters: int) -> list[tuple]:
    """(text, label) of whole texts of each label in the order of ``_place``, up to ``characters`` characters per label.

    A text longer than a quarter of that is passed over. So the driver holds few long texts or many short ones.
    """
    so_far = Window.partitionBy(label).orderBy("_place", text).rowsBetween(Window.unboundedPreceding, 0)
    # A label's window holds the sampled rows alone.
    found = (rows.select("_place", text, label, F.length(text).alias("_n")).filter(F.col("_n").between(1, characters // 4))
             .withColumn("_so_far", F.sum("_n").over(so_far)).filter(F.col("_so_far") <= characters))
    return [(r[1], r[2]) for r in sorted(found.select("_place", text, label).collect())]
