"""Mixing sources to target weights by Poisson replication.

Each source gets a target share of the output. Dividing that share by the size of the source
gives the mean number of times each of its documents should appear. A document's own count is
drawn by inverting the Poisson distribution with that mean at a number in [0, 1) hashed from
the seed and the document, so reruns and retried tasks repeat the same draw.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialframe.llm.small_side import attach_by_key


def _poisson_cdf(mean: Column) -> Column:
    """Array of P(X <= k), k = 0, 1, ..., to where the rest is below double precision.

    Terms are built in logarithms, so large means do not underflow.
    """
    last = F.ceil(mean + 12 * F.sqrt(mean) + 24).cast("int")
    start = F.struct((-mean).alias("log_p"), F.array(F.exp(-mean)).alias("cdf"))
    steps = F.sequence(F.lit(1), last)

    def add(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(mean) - F.log(k.cast("double"))
        total = F.element_at(state["cdf"], -1) + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), F.concat(state["cdf"], F.array(total)).alias("cdf"))

    return F.when(mean > 0, F.aggregate(steps, start, add, lambda s: s["cdf"])).otherwise(F.array(F.lit(1.0)))


def mix_to_weights(docs: DataFrame, weights: dict[str, float] | None = None, exponent: float = 0.7,
                   size: Column | None = None, epochs: float = 1.0, seed: int = 17,
                   source: str = "source", key: str = "doc_id", text: str = "text",
                   copy: str | None = "copy") -> DataFrame:
    """Repeat or thin out documents so that sources reach target shares, in shuffled order.

    ``weights`` gives relative target shares by source; a source it does not name gets none of
    the output. Without it a source's weight is its size to the power ``exponent`` (below 1,
    small sources gain). ``size`` measures a document (default: characters of its text, at
    least 1) and the output holds ``epochs`` times the total size in expectation.

    Output: the input columns and ``copy`` (0, 1, ... within a document; left out if None, and
    it replaces an input column of that name). A null source is a source of its own. Null and
    empty texts take part with size 1. Exact repeats of a row draw the same count. An empty
    table gives an empty table.
    """
    size = F.greatest(F.length(text), F.lit(1)) if size is None else size
    size = F.coalesce(size, F.lit(1)).cast("double")
    rows = docs.withColumn("_source_key", F.xxhash64(F.col(source).isNull(), F.col(source)))
    sizes = rows.groupBy("_source_key").agg(F.first(source).alias("_name"), F.sum(size).alias("_size"))
    if weights is None:
        weight = F.pow("_size", F.lit(float(exponent)))
    else:
        if any(w < 0 or not math.isfinite(w) for w in weights.values()):
            raise ValueError("weights must be finite and not negative")
        named = docs.sparkSession.createDataFrame([(str(k), float(v)) for k, v in weights.items()],
                                                  "_name string, _weight double")
        sizes = sizes.join(named, "_name", "left")
        weight = F.coalesce("_weight", F.lit(0.0))
    sizes = sizes.withColumn("_w", weight)
    total = sizes.agg(F.sum("_w").alias("_all_w"), F.sum("_size").alias("_all_size"))
    mean = F.lit(float(epochs)) * F.col("_all_size") * F.try_divide("_w", "_all_w") / F.col("_size")
    cdf = (sizes.crossJoin(F.broadcast(total)).withColumn("_mean", F.coalesce(mean, F.lit(0.0)))
           .select("_source_key", _poisson_cdf(F.col("_mean")).alias("_cdf")))

    draw = F.xxhash64(F.lit(seed), F.col(key), F.col(text)).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    drawn = (attach_by_key(rows, cdf, "_source_key", "_cdf", F.struct(key, text))
             .withColumn("_draw", draw)
             .withColumn("_times", F.size(F.filter("_cdf", lambda c: c <= F.col("_draw"))))
             .filter("_times > 0")
             .withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("_times") - 1))))
    order = F.xxhash64(F.lit(seed + 1), F.col(key), F.col("_copy"), F.col(text))
    keep = [F.col(c) for c in docs.columns if c != copy]
    return (drawn.withColumn("_order", order).repartition("_order").sortWithinPartitions("_order")
            .select(*keep, *([F.col("_copy").alias(copy)] if copy else [])))
