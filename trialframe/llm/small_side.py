"""Joining a large table with a per-key table whose size is only known at run time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.session import shared_dir

#: Broadcast the per-key table only up to this many array elements (about 8 bytes each).
BROADCAST_ELEMENTS = 2_000_000


def attach_by_key(rows: DataFrame, per_key: DataFrame, key: str, payload: str, spread_by, spread: int = 32) -> DataFrame:
    """Left join ``rows`` with ``per_key`` (one row per ``key``, an array column ``payload``).

    The per-key table is checkpointed and measured. While it is small it is broadcast, so the
    large side is not shuffled. Beyond that both sides are hashed on the key and one of
    ``spread`` slots (``spread_by`` picks the slot of a row), so a key that holds a third of
    all rows is dealt to ``spread`` tasks. Rows whose key is null or unknown get a null payload.
    """
    shared_dir(rows.sparkSession)
    per_key = per_key.select(key, payload).checkpoint()
    size = per_key.agg(F.sum(F.size(payload) + 4)).first()[0] or 0
    if size <= BROADCAST_ELEMENTS:
        return rows.join(F.broadcast(per_key), key, "left")
    slots = per_key.withColumn("_slot", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    return (rows.withColumn("_slot", F.pmod(F.xxhash64(spread_by), F.lit(spread)).cast("int"))
            .join(slots, [key, "_slot"], "left").drop("_slot"))
