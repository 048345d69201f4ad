"""Power spectra of recordings against a direct sum, and against waves of known strength."""

import math

import numpy as np
import pytest

from trialframe.operators.spectrum import mean_spectrum

SAMPLES = "recording_id long, channel string, idx long, value double"


def test_spectrum_counts_whole_seconds_only(spark):
    fs = 250
    at = np.arange(5 * fs)
    wave = 3 * np.sin(2 * np.pi * 8 * at / fs + 0.4) + 2 * np.cos(2 * np.pi * 50 * at / fs) + 1e4
    noise = np.random.default_rng(2).normal(size=2 * fs)
    rows = [(1, "PFC", int(i), float(v)) for i, v in zip(at, wave, strict=True)]
    rows[fs + 3] = (1, "PFC", fs + 3, None)  # the second second lacks a value
    del rows[2 * fs + 9]  # the third one lacks a sample
    rows += rows[:40]  # sent again
    rows.append((1, "PFC", 3 * fs + 1, 7.0))  # a copy that disagrees with the one before
    rows += [(2, "HPC", i, float(v)) for i, v in enumerate(noise)]
    rows += [(3, "PFC", i, 1.0) for i in range(200)] + [(4, "PFC", i, 1.0) for i in range(250)]
    recordings = spark.createDataFrame([(1, fs), (2, fs), (3, 200), (3, None)], "recording_id long, fs_hz int")
    got = {(r.recording_id, r.channel, r.freq): r for r in mean_spectrum(spark.createDataFrame(rows[::-1], SAMPLES), recordings).collect()}
    assert set(got) == {(r, c, f) for r, c in ((1, "PFC"), (2, "HPC")) for f in range(1, 101)}
    for f in range(1, 101):
        assert got[1, "PFC", f].n_blocks == 2
        assert got[1, "PFC", f].power == pytest.approx({8: 4.5, 50: 2.0}.get(f, 0.0), abs=1e-9)
        direct = [2 * abs(sum(x * complex(math.cos(2 * math.pi * f * j / fs), -math.sin(2 * math.pi * f * j / fs))
                              for j, x in enumerate(noise[s:s + fs])))**2 / fs**2 for s in (0, fs)]
        assert got[2, "HPC", f].power == pytest.approx(sum(direct) / 2, rel=1e-9)


def test_no_samples(spark):
    none = mean_spectrum(spark.createDataFrame([], SAMPLES), spark.createDataFrame([(1, 2000)], "recording_id long, fs_hz int"))
    assert none.columns == ["recording_id", "channel", "freq", "n_blocks", "power"] and none.count() == 0
