"""Signal level per channel and second while samples arrive.

The state of a (recording, channel, second) is a bit per sample position and four numbers, so a
re-sent sample is recognised however late it comes, at about 250 bytes a second of signal.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from trialframe.session import run_folder
from trialframe.sources.tables import read_table, table_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEY = ["recording_id", "channel", "second"]
STATE = "seen binary, n_null bigint, squares double, peak double"
REPORT = "recording_id bigint, channel string, second bigint, n_samples bigint, n_null bigint, rms double, peak double"


def update_second(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add the new positions of one second to its state and report its level so far."""
    packed, n_null, squares, peak = state.get if state.exists else (b"", 0, 0.0, 0.0)
    seen = np.unpackbits(np.frombuffer(packed, np.uint8)).astype(bool)
    for rows in batches:
        rows = rows.drop_duplicates("position")
        position = rows["position"].to_numpy()
        if len(position) and position.max() >= len(seen):
            seen = np.pad(seen, (0, int(position.max()) + 1 - len(seen)))
        new = ~seen[position]
        seen[position] = True
        values = rows["value"].to_numpy(dtype=float)[new]
        present = values[~np.isnan(values)]
        n_null += len(values) - len(present)
        squares += float(present @ present)
        peak = max(peak, float(np.abs(present).max(initial=0.0)))
    state.update((np.packbits(seen).tobytes(), n_null, squares, peak))
    n = int(seen.sum())
    known = n > n_null
    yield pd.DataFrame({"recording_id": [key[0]], "channel": [key[1]], "second": [key[2]], "n_samples": [n], "n_null": [n_null],
                        "rms": [(squares / (n - n_null)) ** 0.5 if known else None], "peak": [peak if known else None]})


def start_signal_monitor(samples: DataFrame, recordings: DataFrame, report_dir: str, checkpoint_dir: str,
                         available_now: bool = False, trigger_seconds: float = 10) -> StreamingQuery:
    """Keep the report of :func:`read_signal_report` up to date with a stream of samples.

    Each delivery writes the seconds it touched as one partition; a delivery that is repeated after a
    restart replaces its own partition. Samples of unknown recordings are left out.

    A late copy of a sample must not count twice, so the state of every second (about 250 bytes) is kept for
    good. For long runs let ``spark.sql.streaming.stateStore.providerClass`` name the RocksDB provider, which
    keeps it on disk instead of in executor memory.
    """
    fs = recordings.select("recording_id", "fs_hz")
    placed = samples.join(fs, "recording_id").select(
        "recording_id", "channel", F.floor(F.col("idx") / F.col("fs_hz")).alias("second"),
        F.pmod("idx", F.col("fs_hz").cast("bigint")).alias("position"), "value")
    levels = placed.groupBy(*KEY).applyInPandasWithState(update_second, REPORT, STATE, "update", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("delivery", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("delivery").parquet(report_dir))
    writer = levels.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    trigger = {"availableNow": True} if available_now else {"processingTime": f"{trigger_seconds} seconds"}
    return writer.trigger(**trigger).start()


def read_signal_report(spark: SparkSession, report_dir: str) -> DataFrame:
    """The latest level of every second reported so far."""
    rows = spark.read.schema(REPORT + ", delivery bigint").parquet(report_dir)
    level = F.max_by(F.struct("n_samples", "n_null", "rms", "peak"), "delivery").alias("_level")
    return rows.groupBy(*KEY).agg(level).select(*KEY, "_level.*")


def live_signal_monitor(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Level per recording, channel and second after streaming all files of ``lfp_samples``."""
    # As a pattern, the path may name a single file as well as a folder.
    out, path = run_folder(spark, "signal_monitor", target), table_path(base_dir, "lfp_samples").replace(".parquet", "[.]parquet")
    samples = (spark.readStream.schema("recording_id bigint, channel string, idx bigint, value double")
               .option("maxFilesPerTrigger", 100).parquet(path))
    start_signal_monitor(samples, read_table(spark, base_dir, "recordings"), f"{out}/report", f"{out}/checkpoint",
                         available_now=True).awaitTermination()
    return read_signal_report(spark, f"{out}/report")
