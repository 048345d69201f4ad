"""Power spectra of long recordings, one second at a time.

Samples are gathered per recording, channel and second, so a recording of any length spreads over
many tasks. Each complete second becomes one short spectrum in the workers; Spark averages them.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField

from trialframe.operators import sample_blocks as SB

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def power_at(signal: np.ndarray, highest: int) -> np.ndarray:
    """Power at 1 to ``highest`` Hz of one second of signal; a sine wave of amplitude A has A**2 / 2."""
    parts = np.fft.rfft(signal - signal.mean())[1:highest + 1]
    return 2 * (parts.real**2 + parts.imag**2) / len(signal)**2


def mean_spectrum(samples: DataFrame, recordings: DataFrame, highest: int = 100) -> DataFrame:
    """Mean power per recording, channel and whole frequency up to ``highest`` Hz: n_blocks seconds, power.

    Only seconds count whose samples all arrived with a value. Re-sent samples count once; a position
    whose copies disagree counts as missing. Recordings without a sampling rate above twice ``highest``
    are left out.
    """
    rates = recordings.filter(F.col("fs_hz") > 2 * highest).groupBy("recording_id").agg(F.max("fs_hz").alias("fs_hz"))

    def spectra(second, channels):
        for channel, p in channels.items():
            signal = p.value[~p.disagree & (p.n_values > 0) & ~np.isnan(p.value)]
            if len(signal) > 2 * highest:
                yield [pa.array([channel]), pa.array([len(signal)]), pa.array([power_at(signal, highest)], pa.list_(pa.float64()))]
    columns = [StructField("channel", StringType()), StructField("_n", LongType()), StructField("_powers", ArrayType(DoubleType()))]
    seconds = SB.pack_samples(samples.join(rates, "recording_id"), F.floor(F.col("idx") / F.col("fs_hz")))
    whole = SB.map_blocks(seconds, spectra, columns).join(rates, "recording_id").filter("_n = fs_hz")
    powers = whole.select("recording_id", "channel", F.posexplode("_powers").alias("_at", "_power"))
    return (powers.groupBy("recording_id", "channel", (F.col("_at") + 1).alias("freq"))
            .agg(F.count(F.lit(1)).alias("n_blocks"), F.avg("_power").alias("power")))
