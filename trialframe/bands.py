"""Frequency banks and band definitions of the trial feature set, and the feature names they generate.

The default preset: power in 8 bands (4 low, 4 high) per region, early and late; phase
clustering between regions in 5 bands, early and late; phase-amplitude coupling for 8
power frequencies x 3 phase frequencies. Feature names are generated from the preset, so a
different preset yields a consistent schema.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import DoubleType, StringType, StructField, StructType


@dataclass(frozen=True)
class Bank:
    """Wavelet frequencies (Hz) with cycles rising linearly from ``cycles[0]`` to ``cycles[1]``."""
    freqs: tuple[int, ...]
    cycles: tuple[float, float]
    bands: tuple[tuple[str, float, float], ...] = ()   # (name, lo inclusive, hi exclusive)
    early: int | None = None                            # early-window length in samples (None: no split)

    def cycle_of(self, i: int) -> float:
        n = len(self.freqs)
        lo, hi = self.cycles
        return lo if n == 1 else lo + (hi - lo) * i / (n - 1)


@dataclass(frozen=True)
class FeatureSpec:
    fs: int = 2000
    epoch_len: int = 4000
    event_offset: int = 2000
    baseline: tuple[int, int] = (400, 1400)
    window: tuple[int, int] = (2000, 3400)
    ispc_size: int = 600
    # Early/late split lengths: the preset splits the analysis window after 9, 40 and 18 samples.
    low: Bank = field(default_factory=lambda: Bank(
        tuple(range(2, 20)), (3.0, 6.0),
        (("delta", 2, 4), ("theta", 4, 10), ("alpha", 10, 15), ("beta_lo", 15, 20)), early=9))
    high: Bank = field(default_factory=lambda: Bank(
        tuple(range(20, 100)), (6.0, 12.0),
        (("beta_hi", 20, 30), ("gamma_lo", 30, 60), ("gamma_mid", 60, 80), ("gamma_hi", 80, 100)), early=40))
    ispc: Bank = field(default_factory=lambda: Bank(
        tuple(range(4, 40)), (4.0, 9.0),
        (("theta", 4, 10), ("alpha", 10, 15), ("beta_lo", 15, 22), ("beta_hi", 22, 30), ("gamma_lo", 30, 40)),
        early=18))
    pac_power: Bank = field(default_factory=lambda: Bank(tuple(range(30, 101, 10)), (6.0, 12.0)))
    pac_phase: Bank = field(default_factory=lambda: Bank((6, 8, 10), (3.0, 5.0)))
    regions: tuple[str, ...] = ("hpc", "pfc")
    # Coupling: power of the first channel against phase of the second.
    pac_channels: tuple[str, str] = ("PFC", "HPC")

    def power_features(self, region: str) -> list[str]:
        out = []
        for bank in (self.high, self.low):
            for name, _, _ in bank.bands:
                out += [f"{region}_{name}_e", f"{region}_{name}_l"]
        return out

    def ispc_features(self) -> list[str]:
        out = []
        for name, _, _ in self.ispc.bands:
            out += [f"{name}_ispc_e", f"{name}_ispc_l"]
        return out

    def pac_features(self) -> list[str]:
        return [f"pac_{p}hz_{f}hz" for p in self.pac_power.freqs for f in self.pac_phase.freqs]

    def feature_columns(self) -> list[str]:
        out = []
        for r in self.regions:
            out += self.power_features(r)
        return out + self.ispc_features() + self.pac_features()

    def families(self) -> dict[str, list[str]]:
        """The six per-cue feature files: high and low power per region, phase clustering, coupling."""
        fam = {}
        for r in self.regions:
            fam[f"{r}_high"] = [c for c in self.power_features(r) if any(c.startswith(f"{r}_{b[0]}_")
                                                                         for b in self.high.bands)]
            fam[f"{r}_low"] = [c for c in self.power_features(r) if any(c.startswith(f"{r}_{b[0]}_")
                                                                        for b in self.low.bands)]
        fam["ispc"] = self.ispc_features()
        fam["pac"] = self.pac_features()
        return fam

    def stream_schema(self) -> StructType:
        """trial_n, the features, cue: the layout of feature files delivered for scoring."""
        return StructType([StructField("trial_n", StringType())]
                          + [StructField(c, DoubleType()) for c in self.feature_columns()]
                          + [StructField("cue", StringType())])


DEFAULT = FeatureSpec()
FEATURES = DEFAULT.feature_columns()
