"""Brain-recording jobs: sample ingest and audits, cue presentations, epochs, rejection, epoch store,
reviews and wavelet features.

Tables: ``lfp_samples`` (long samples), ``cue_events`` (marker lines), ``recordings``,
``animals`` (a small dimension) and
``trial_reviews``. Epochs travel as packed rows, one per presentation and channel.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from trialframe.bands import DEFAULT, FEATURES, FeatureSpec
from trialframe.functions.distributions import t_two_sided_p
from trialframe.operators import sample_blocks as SB
from trialframe.operators import signal as G
from trialframe.operators.aggregates import corr_expr, merge_suffixed
from trialframe.operators import wavelets as WV
from trialframe.operators.classify import score
from trialframe.operators.spectrum import mean_spectrum
from trialframe.plans.cues import NoTrainingRows, feature_rows, train_cue_model
from trialframe.session import run_folder, shared_dir
from trialframe.sources.lfp import REVIEW_KEY, current_reviews, ingest_samples, merge_review_batch
from trialframe.sources.tables import read_table

KEY = G.PRESENTATION_KEY
EPOCH_KEY = G.EPOCH_KEY
CUES = ("coke", "saline")
MAX_EPOCH_BATCH = 64


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "lfp_samples").select("recording_id", "channel", "idx", "value")


# ---------------------------------------------------------------------------------------------
# Samples


def load_lfp_samples(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Clean sample table (one row per recording, channel and position), written under the shared folder."""
    return ingest_samples(_raw(spark, base_dir), run_folder(spark, "lfp_samples", target))


LOAD_LFP_SAMPLES_SQL = """
SELECT recording_id, channel, idx, max(value) AS value FROM lfp_samples GROUP BY recording_id, channel, idx
HAVING NOT (count(value) > 0 AND count(value) < count(*)) AND coalesce(min(value) = max(value), true)
"""


def recording_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per recording and channel: rows, positions, repeats, gaps, nulls and RMS of the clean signal."""
    s = G.sample_keys_status(_raw(spark, base_dir))
    v = F.when(~F.col("_disagree"), F.col("value"))
    g = s.groupBy("recording_id", "channel").agg(
        F.sum("_copies").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_positions"),
        F.min("idx").alias("min_idx"), F.max("idx").alias("max_idx"),
        F.count_if(F.col("_nv") == 0).cast("bigint").alias("n_null"),
        F.sqrt(F.avg(v * v)).alias("rms"))
    return g.select("recording_id", "channel", "n_rows", "n_positions",
                    (F.col("n_rows") - F.col("n_positions")).alias("n_repeated"), "min_idx", "max_idx",
                    (F.col("max_idx") - F.col("min_idx") + 1 - F.col("n_positions")).alias("n_missing"),
                    "n_null", "rms")


RECORDING_QUALITY_REPORT_SQL = """
WITH k AS (SELECT recording_id, channel, idx, count(*) AS copies, max(value) AS value
           FROM lfp_samples GROUP BY recording_id, channel, idx)
SELECT recording_id, channel, sum(copies)::BIGINT AS n_rows, count(*)::BIGINT AS n_positions,
       (sum(copies) - count(*))::BIGINT AS n_repeated, min(idx) AS min_idx, max(idx) AS max_idx,
       (max(idx) - min(idx) + 1 - count(*))::BIGINT AS n_missing,
       count(*) FILTER (WHERE value IS NULL)::BIGINT AS n_null, sqrt(avg(value * value)) AS rms
FROM k GROUP BY recording_id, channel
"""


def gap_runs(samples: DataFrame, keys: list[str], block: int = SB.BLOCK) -> DataFrame:
    """Runs of missing positions between the first and last present idx: keys (recording and channel), gap_start, gap_length.

    Gaps inside an index block are found where the block lies; gaps that straddle
    blocks come from a window over the per-block (first, last) list. No task ever holds a
    whole recording, however long it runs.
    """
    def gaps(at, channels):
        """Gaps within the block, and a row with its first and last position."""
        for channel, p in channels.items():
            if at is not None:
                after = np.flatnonzero(np.diff(p.idx) > 1)
                start, length = p.idx[after] + 1, p.idx[after + 1] - p.idx[after] - 1
                yield [pa.repeat(channel, len(after) + 1), pa.array(np.append(start, p.idx[0])), pa.array(np.append(length, p.idx[-1])),
                       pa.array(np.append(np.zeros(len(after), bool), True))]
    columns = [StructField("channel", StringType()), StructField("gap_start", LongType()), StructField("gap_length", LongType()), StructField("_ends", BooleanType())]
    # Both kinds of rows are read; written once, they cost one pass over the samples.
    shared_dir(samples.sparkSession)
    found = SB.map_blocks(SB.pack_samples(samples.withColumn("value", F.lit(0.0)), SB.index_block(block)), gaps, columns).checkpoint()
    previous = F.lag("gap_length").over(Window.partitionBy(*keys).orderBy("gap_start"))
    across = (found.filter("_ends").withColumn("_prev", previous).filter(F.col("gap_start") - F.col("_prev") > 1)
              .select(*keys, (F.col("_prev") + 1).alias("gap_start"), (F.col("gap_start") - F.col("_prev") - 1).alias("gap_length")))
    return found.filter("NOT _ends").drop("_ends").unionByName(across)


def recording_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every run of sample positions that never arrived, per recording and channel."""
    return gap_runs(_raw(spark, base_dir), ["recording_id", "channel"])


RECORDING_GAP_REPORT_SQL = """
WITH p AS (SELECT DISTINCT recording_id, channel, idx FROM lfp_samples),
l AS (SELECT recording_id, channel, idx, lag(idx) OVER (PARTITION BY recording_id, channel ORDER BY idx) AS prev FROM p)
SELECT recording_id, channel, prev + 1 AS gap_start, idx - prev - 1 AS gap_length FROM l WHERE idx - prev > 1
"""


def recording_spectrum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Power from 1 to 100 Hz of every recording and channel: shows mains hum and the rhythm that dominates."""
    return mean_spectrum(_raw(spark, base_dir), read_table(spark, base_dir, "recordings"))


def _clean_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    s = G.sample_keys_status(_raw(spark, base_dir))
    return s.filter(~F.col("_disagree")).select("recording_id", "channel", "idx", "value")


def channel_median_by_recording(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median of the non-null values per recording and channel, with only values near it shuffled and ranked."""
    from trialframe.operators.summaries import exact_quantiles
    s = _clean_positions(spark, base_dir)
    keys = s.groupBy("recording_id", "channel").agg(F.count("value").cast("bigint").alias("n"))
    med = exact_quantiles(s, "value", [0.5], ["recording_id", "channel"]).select(
        "recording_id", "channel", F.col("_q")[0].alias("median_value"))
    return keys.join(med, ["recording_id", "channel"], "left").select("recording_id", "channel", "n", "median_value")


CHANNEL_MEDIAN_BY_RECORDING_SQL = """
WITH k AS (SELECT recording_id, channel, idx, max(value) AS value FROM lfp_samples GROUP BY ALL)
SELECT recording_id, channel, count(value)::BIGINT AS n, median(value) AS median_value FROM k GROUP BY ALL
"""


def approx_channel_median(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median per recording and channel from a mergeable sketch (rank error <= n / accuracy)."""
    s = _clean_positions(spark, base_dir).filter(F.col("value").isNotNull())
    return s.groupBy("recording_id", "channel").agg(
        F.count("value").cast("bigint").alias("n"),
        F.percentile_approx("value", 0.5, accuracy).alias("approx_median"))


def channel_pair_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per recording: correlation of PFC and HPC over positions where all three channels are set,
    raw and after subtracting the reference."""
    a = G.aligned_channels(_raw(spark, base_dir))
    ok = (F.col("pfc").isNotNull() & F.col("hpc").isNotNull() & F.col("ref").isNotNull()
          & F.col("has_pfc") & F.col("has_hpc") & F.col("has_ref"))
    a = a.filter(ok).select("recording_id", "pfc", "hpc", (F.col("pfc") - F.col("ref")).alias("pr"),
                            (F.col("hpc") - F.col("ref")).alias("hr"))
    g = a.groupBy("recording_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_pairs"),
                                      corr_expr("pfc", "hpc")[1].alias("corr_raw"),
                                      corr_expr("pr", "hr")[1].alias("corr_referenced"))
    return g.select("recording_id", "n_pairs",
                    F.when(F.col("n_pairs") >= 2, F.col("corr_raw")).alias("corr_raw"),
                    F.when(F.col("n_pairs") >= 2, F.col("corr_referenced")).alias("corr_referenced"))


CHANNEL_PAIR_CORRELATION_SQL = """
WITH k AS (SELECT recording_id, idx,
             max(value) FILTER (WHERE channel = 'PFC') AS pfc, max(value) FILTER (WHERE channel = 'HPC') AS hpc,
             max(value) FILTER (WHERE channel = 'REF') AS ref FROM lfp_samples GROUP BY recording_id, idx),
v AS (SELECT recording_id, pfc, hpc, pfc - ref AS pr, hpc - ref AS hr FROM k
      WHERE pfc IS NOT NULL AND hpc IS NOT NULL AND ref IS NOT NULL)
SELECT recording_id, count(*)::BIGINT AS n_pairs,
  CASE WHEN count(*) >= 2 AND regr_sxx(hpc, pfc) * regr_syy(hpc, pfc) > 0
       THEN regr_sxy(hpc, pfc) / sqrt(regr_sxx(hpc, pfc) * regr_syy(hpc, pfc)) END AS corr_raw,
  CASE WHEN count(*) >= 2 AND regr_sxx(hr, pr) * regr_syy(hr, pr) > 0
       THEN regr_sxy(hr, pr) / sqrt(regr_sxx(hr, pr) * regr_syy(hr, pr)) END AS corr_referenced
FROM v GROUP BY recording_id
"""


def rereference_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """PFC and HPC minus REF at every position where the channel and REF both have a row."""
    return G.rereference(_raw(spark, base_dir))


REREFERENCE_SAMPLES_SQL = """
WITH k AS (SELECT recording_id, channel, idx, max(value) AS value FROM lfp_samples GROUP BY ALL)
SELECT c.recording_id, c.channel, c.idx, c.value - r.value AS value
FROM k c JOIN k r ON r.recording_id = c.recording_id AND r.idx = c.idx AND r.channel = 'REF'
WHERE c.channel IN ('PFC', 'HPC')
"""


# ---------------------------------------------------------------------------------------------
# Recordings, events, reviews


def catalog(recordings: DataFrame, animals: DataFrame) -> DataFrame:
    """Recordings with the animal, cue day and treatment encoded in their session names (lazy)."""
    tokens = F.split(F.col("session_name"), "_")
    animal = F.try_element_at(F.filter(tokens, lambda t: t.contains("rat")), F.lit(1))
    first = F.try_element_at(tokens, F.lit(1))
    cue_day = F.when(first.rlike("^CUE[0-9]+$"), F.substring(first, 4, 1 << 20).cast("int"))
    ephys = F.try_element_at(F.filter(tokens, lambda t: t.startswith("Ephys")), F.lit(1))
    r = recordings.select("recording_id", "session_name", animal.alias("animal"), cue_day.alias("cue_day"),
                          ephys.alias("ephys"), "started_at", "fs_hz")
    return r.join(animals.select("animal", "treatment"), "animal", "left")


def checked_catalog(recordings: DataFrame, animals: DataFrame) -> DataFrame:
    """The catalog, after failing if any recording names no animal or one missing from ``animals``."""
    cat = catalog(recordings, animals)
    bad = [r["recording_id"] for r in cat.filter(F.col("treatment").isNull()).select("recording_id")
           .orderBy("recording_id").collect()]
    if bad:
        raise ValueError(f"recordings with no known animal: {bad}")
    return cat


def recording_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per recording with animal, cue day and treatment; fails on an unknown animal."""
    cat = checked_catalog(read_table(spark, base_dir, "recordings"), read_table(spark, base_dir, "animals"))
    return cat.select("recording_id", "session_name", "animal", "cue_day", "treatment", "started_at", "fs_hz")


def _presentations(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.presentations(read_table(spark, base_dir, "cue_events"), read_table(spark, base_dir, "recordings"))


def load_cue_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """One timed presentation per recording, cue and marker name, with its centre sample."""
    return _presentations(spark, base_dir)


LOAD_CUE_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT recording_id, lower(trim(cue)) AS cue, event, seq, ts_s, logged_at FROM cue_events
           WHERE lower(trim(cue)) IN ('coke', 'saline')),
g AS (SELECT recording_id, cue, event, min(seq) AS first_seq, arg_max(ts_s, seq) AS ts_s,
             count(DISTINCT seq) AS n_lines FROM e GROUP BY ALL)
SELECT g.recording_id, g.cue, g.event, g.first_seq::BIGINT AS first_seq, g.ts_s,
       CAST(round_even(g.ts_s * r.fs_hz, 0) AS BIGINT) AS center_idx, g.n_lines::BIGINT AS n_lines
FROM g LEFT JOIN recordings r USING (recording_id)
"""


def event_timing_audit(spark: SparkSession, base_dir: str, late_seconds: int = 60) -> DataFrame:
    """Per recording and cue: lines, repeats, marker names, reused names, missing and late times."""
    raw = (read_table(spark, base_dir, "cue_events")
           .select("recording_id", G.clean_cue().alias("cue"), "event", "seq", "ts_s", "logged_at")
           .filter(F.col("cue").isin(*CUES)))
    lines = raw.groupBy("recording_id", "cue", "event", "seq", "ts_s", "logged_at").agg(
        F.count(F.lit(1)).alias("_copies"))
    rec = read_table(spark, base_dir, "recordings").select("recording_id", "started_at")
    lines = lines.join(rec, "recording_id", "left")
    lag_us = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("logged_at"))
    late = F.col("ts_s").isNotNull() & (lag_us > (F.col("ts_s") + late_seconds) * 1e6)
    per_event = lines.groupBy("recording_id", "cue", "event").agg(F.count_distinct("seq").alias("_nseq"))
    reused = per_event.groupBy("recording_id", "cue").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_events"),
        F.count_if(F.col("_nseq") > 1).cast("bigint").alias("n_reused"))
    g = lines.groupBy("recording_id", "cue").agg(
        F.sum("_copies").cast("bigint").alias("n_lines"), F.count(F.lit(1)).alias("_distinct"),
        F.count_if(F.col("ts_s").isNull()).cast("bigint").alias("n_null_ts"),
        F.count_if(late).cast("bigint").alias("n_late"))
    return (g.join(reused, ["recording_id", "cue"])
            .select("recording_id", "cue", "n_lines", (F.col("n_lines") - F.col("_distinct")).alias("n_repeats"),
                    "n_events", "n_reused", "n_null_ts", "n_late"))


EVENT_TIMING_AUDIT_SQL = """
WITH raw AS (SELECT recording_id, lower(trim(cue)) AS cue, event, seq, ts_s, logged_at FROM cue_events
             WHERE lower(trim(cue)) IN ('coke', 'saline')),
l AS (SELECT recording_id, cue, event, seq, ts_s, logged_at, count(*) AS copies FROM raw GROUP BY ALL),
lr AS (SELECT l.*, r.started_at FROM l LEFT JOIN recordings r USING (recording_id)),
pe AS (SELECT recording_id, cue, event, count(DISTINCT seq) AS nseq FROM l GROUP BY ALL),
ru AS (SELECT recording_id, cue, count(*) AS n_events, count(*) FILTER (WHERE nseq > 1) AS n_reused FROM pe GROUP BY ALL)
SELECT lr.recording_id, lr.cue, sum(copies)::BIGINT AS n_lines, (sum(copies) - count(*))::BIGINT AS n_repeats,
       any_value(ru.n_events)::BIGINT AS n_events, any_value(ru.n_reused)::BIGINT AS n_reused,
       count(*) FILTER (WHERE ts_s IS NULL)::BIGINT AS n_null_ts,
       count(*) FILTER (WHERE ts_s IS NOT NULL AND
         date_diff('microsecond', started_at, logged_at) > (ts_s + 60) * 1e6)::BIGINT AS n_late
FROM lr JOIN ru USING (recording_id, cue) GROUP BY lr.recording_id, lr.cue
"""


def upsert_trial_reviews(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Current keep/drop decision per presentation and channel, merged into the decisions in ``target`` (latest wins)."""
    return merge_review_batch(spark, read_table(spark, base_dir, "trial_reviews"), run_folder(spark, "trial_reviews", target))


UPSERT_TRIAL_REVIEWS_SQL = """
WITH d AS (SELECT DISTINCT recording_id, cue, event, channel, keep, reviewer, reviewed_at FROM trial_reviews)
SELECT recording_id, cue, event, channel, arg_max(keep, reviewed_at) AS keep, arg_max(reviewer, reviewed_at) AS reviewer,
       max(reviewed_at) AS reviewed_at, count(DISTINCT reviewed_at)::BIGINT AS n_reviews
FROM d GROUP BY ALL
"""


# ---------------------------------------------------------------------------------------------
# Epochs and rejection


def _epochs(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.extract_epochs(_raw(spark, base_dir), _presentations(spark, base_dir))


def extract_epochs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Re-referenced 4,000-sample epochs (PFC, HPC) of every full timed presentation."""
    return _epochs(spark, base_dir)


def sliding_rms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forward RMS (500 samples, step 1, shrinking tail) of every epoch channel."""
    return G.sliding_rms(_epochs(spark, base_dir), 500)


def flag_artifacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per epoch channel: median RMS, threshold 1.8 x median and the flagged offsets."""
    return G.flag_artifacts(G.sliding_rms(_epochs(spark, base_dir), 500), 1.8)


def epoch_rms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-epoch RMS and median value per presentation and channel."""
    ep = _epochs(spark, base_dir)
    return ep.groupBy(*EPOCH_KEY).agg(F.sqrt(F.avg(F.col("value") * F.col("value"))).alias("rms"),
                                      F.median("value").alias("median_value"))


def _status(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Presentations, their packed epochs and the status of each."""
    pres = _presentations(spark, base_dir)
    ep = G.packed_epochs(_raw(spark, base_dir), pres)
    return pres, ep, G.trial_status(pres, ep, G.packed_artifacts(ep, 500, 1.8))


def reject_artifact_trials(spark: SparkSession, base_dir: str) -> DataFrame:
    """'short', 'artifact' or 'kept' for every timed presentation."""
    return _status(spark, base_dir)[2]


def rejection_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Presentations seen, untimed, short, artifactual and kept per recording and cue."""
    pres, _, status = _status(spark, base_dir)
    j = pres.select(*KEY, "center_idx").join(status.select(*KEY, "status"), KEY, "left")
    return j.groupBy("recording_id", "cue").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_presentations"),
        F.count_if(F.col("center_idx").isNull()).cast("bigint").alias("n_untimed"),
        F.count_if(F.col("status") == "short").cast("bigint").alias("n_short"),
        F.count_if(F.col("status") == "artifact").cast("bigint").alias("n_artifact"),
        F.count_if(F.col("status") == "kept").cast("bigint").alias("n_kept"))


def kept_trials(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """(kept presentations with trial numbers, labels and treatment; the packed epochs of all presentations)."""
    pres, ep, status = _status(spark, base_dir)
    kept = (status.filter(F.col("status") == "kept").select(*KEY)
            .join(pres.select(*KEY, "first_seq"), KEY))
    kept = G.number_trials(kept, ["recording_id", "cue"], "first_seq")
    cat = checked_catalog(read_table(spark, base_dir, "recordings"), read_table(spark, base_dir, "animals"))
    kept = kept.join(cat.select("recording_id", "ephys", "animal", "treatment"), "recording_id")
    trial_n = F.concat_ws("_", F.col("ephys"), F.col("animal"), F.concat(F.lit("trial"), F.col("trial")))
    kept = kept.select(*KEY, "trial", trial_n.alias("trial_n"), "animal", "treatment")
    return kept, ep


def epoch_store_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Packed epochs of kept presentations: one row per presentation and channel."""
    kept, ep = kept_trials(spark, base_dir)
    return (ep.join(kept, KEY)
            .select(*KEY, "channel", "trial", "trial_n", "animal", "treatment", "samples"))


def write_epoch_store(store: DataFrame, path: str) -> None:
    """Write packed epochs partitioned by treatment, cue and channel; a rerun replaces the store."""
    store.write.mode("overwrite").partitionBy("treatment", "cue", "channel").parquet(path)


STORE_SCHEMA = ("recording_id bigint, event string, trial int, trial_n string, animal string, "
                "samples array<double>, treatment string, cue string, channel string")


def read_epoch_store(spark: SparkSession, path: str) -> DataFrame:
    """An epoch store, also when no trial was kept (the schema is declared, not inferred)."""
    cols = ["recording_id", "cue", "event", "channel", "trial", "trial_n", "animal", "treatment", "samples"]
    return spark.read.schema(STORE_SCHEMA).parquet(path).select(*cols)


def build_epoch_store(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Number kept trials, attach animal and treatment, and store packed epochs by treatment, cue, region."""
    path = f"{run_folder(spark, 'epoch_store', target)}/store"
    write_epoch_store(epoch_store_rows(spark, base_dir), path)
    return read_epoch_store(spark, path)


def _decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_reviews(read_table(spark, base_dir, "trial_reviews"))


def accepted(kept: DataFrame, decisions: DataFrame, regions=("PFC", "HPC")) -> DataFrame:
    """Kept presentations whose current decision keeps every listed region."""
    ok = (decisions.filter(F.col("channel").isin(*regions))
          .groupBy(*KEY).agg(F.count_if(F.col("keep") == F.lit(True)).alias("_n_keep"))
          .filter(F.col("_n_keep") == len(regions)).select(*KEY))
    return kept.join(ok, KEY, "left_semi")


def apply_trial_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored trials that the current review accepts in both regions."""
    kept, _ = kept_trials(spark, base_dir)
    return accepted(kept, _decisions(spark, base_dir)).select(*KEY, "trial", "trial_n", "treatment")


def review_key_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept channels without a usable decision ('no_decision') and decisions naming no kept trial ('no_trial')."""
    kept, _ = kept_trials(spark, base_dir)
    chans = kept.select(*KEY, F.explode(F.array(F.lit("PFC"), F.lit("HPC"))).alias("channel"))
    dec = _decisions(spark, base_dir)
    usable = dec.filter(F.col("keep").isNotNull()).select(*REVIEW_KEY)
    no_decision = chans.join(usable, REVIEW_KEY, "left_anti").withColumn("problem", F.lit("no_decision"))
    no_trial = (dec.select(*REVIEW_KEY).join(kept.select(*KEY), KEY, "left_anti")
                .withColumn("problem", F.lit("no_trial")))
    return no_decision.unionByName(no_trial).select(*REVIEW_KEY, "problem")


def compare_channel_reviews(decisions: DataFrame) -> DataFrame:
    """Presentations reviewed in both regions, with both decisions side by side; ``agree`` is null where one was skipped."""
    pfc, hpc = (decisions.filter(F.col("channel") == c).select(*KEY, "keep", "reviewer") for c in ("PFC", "HPC"))
    both = merge_suffixed(pfc, hpc, KEY, ("_pfc", "_hpc"))
    return both.select("*", (F.col("keep_pfc") == F.col("keep_hpc")).alias("agree"),
                       (F.col("reviewer_pfc") == F.col("reviewer_hpc")).alias("same_reviewer"))


def review_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Do reviewers judge both regions of a presentation alike? One bad region drops a whole trial, so these deserve a second look."""
    return compare_channel_reviews(_decisions(spark, base_dir))


REVIEW_AGREEMENT_SQL = """
WITH d AS (SELECT recording_id, cue, event, channel, keep, reviewer FROM trial_reviews
           QUALIFY row_number() OVER (PARTITION BY recording_id, cue, event, channel
                                      ORDER BY reviewed_at DESC, reviewer DESC, keep DESC NULLS LAST) = 1)
SELECT p.recording_id, p.cue, p.event, p.keep AS keep_pfc, p.reviewer AS reviewer_pfc, h.keep AS keep_hpc, h.reviewer AS reviewer_hpc,
       p.keep = h.keep AS agree, p.reviewer = h.reviewer AS same_reviewer
FROM d p JOIN d h USING (recording_id, cue, event) WHERE p.channel = 'PFC' AND h.channel = 'HPC'
"""


def trial_counts_by_condition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept and accepted trials for every treatment and cue, zero for empty combinations."""
    kept, _ = kept_trials(spark, base_dir)
    acc = accepted(kept, _decisions(spark, base_dir))
    nk = kept.groupBy("treatment", "cue").agg(F.count(F.lit(1)).alias("n_kept"))
    na = acc.groupBy("treatment", "cue").agg(F.count(F.lit(1)).alias("n_accepted"))
    grid = (read_table(spark, base_dir, "animals").select("treatment").distinct()
            .select("treatment", F.explode(F.array(*[F.lit(c) for c in CUES])).alias("cue")))
    return (grid.join(nk, ["treatment", "cue"], "left").join(na, ["treatment", "cue"], "left")
            .select("treatment", "cue", F.coalesce(F.col("n_kept"), F.lit(0)).cast("bigint").alias("n_kept"),
                    F.coalesce(F.col("n_accepted"), F.lit(0)).cast("bigint").alias("n_accepted")))


def curated_trial_samples(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """The reviewed trials of the epoch store as plain samples, both regions side by side, for analysis elsewhere.

    Trials are told apart by recording, cue and marker name, as trial labels repeat across recordings.
    """
    store = build_epoch_store(spark, base_dir, target)
    trials = accepted(store, _decisions(spark, base_dir))
    regions = [F.max(F.when(F.col("channel") == c, F.col("samples"))).alias(c.lower()) for c in ("PFC", "HPC")]
    paired = trials.groupBy(*KEY, "trial_n", "animal", "treatment").agg(*regions)
    unpacked = paired.select(*KEY, "trial_n", "animal", "treatment", F.posexplode(F.arrays_zip("pfc", "hpc")).alias("offset", "_v"))
    time_ms = (F.col("offset") - DEFAULT.event_offset) * (1000.0 / DEFAULT.fs)
    return unpacked.select(*KEY, "offset", "trial_n", "animal", "treatment", time_ms.alias("time_ms"), "_v.pfc", "_v.hpc")


FILE_ROLES = ("PFC", "HPC", "REF", *CUES)


def delivery_report(file_names: DataFrame, recordings: DataFrame) -> DataFrame:
    """Which recording has which of its five files, and which are missing, by the names of a delivery alone.

    ``file_names`` holds names like ``<recording_id>_<role>.csv``. Every recording that is registered or
    named by a file gets one row per role, with a null ``file_name`` where the file is missing.
    """
    name = F.col("file_name")
    parts = file_names.select(name, F.regexp_extract(name, r"^([0-9]+)_", 1).try_cast("bigint").alias("recording_id"),
                              F.regexp_extract(name, r"^[0-9]+_(.*)[.]csv$", 1).alias("_role")).filter("recording_id IS NOT NULL")
    per_role = F.array(*[F.struct(F.lit(r).alias("role"), F.min(F.when(F.col("_role") == r, name)).alias("file_name")) for r in FILE_ROLES])
    delivered = parts.groupBy("recording_id").agg(per_role.alias("_files"))
    known = recordings.filter("recording_id IS NOT NULL").select("recording_id").distinct().withColumn("_known", F.lit(True))
    none = F.array(*[F.struct(F.lit(r).alias("role"), F.lit(None).cast("string").alias("file_name")) for r in FILE_ROLES])
    files = known.join(delivered, "recording_id", "full").withColumn("_files", F.coalesce("_files", none))
    return files.select("recording_id", F.inline("_files"), F.coalesce("_known", F.lit(False)).alias("registered"),
                        F.forall("_files", lambda f: f["file_name"].isNotNull()).alias("complete"))


# ---------------------------------------------------------------------------------------------
# Wavelet features


def morlet_transform(spark: SparkSession, base_dir: str, spec: FeatureSpec = DEFAULT) -> DataFrame:
    """Wavelet power and phase of every kept epoch at the low-frequency bank, sample by sample."""
    store = epoch_store_rows(spark, base_dir).select(*EPOCH_KEY, "samples")
    schema = ("recording_id bigint, cue string, event string, channel string, freq int, offset int, "
              "power double, phase double")
    return store.mapInPandas(WV.transform_batches(spec.low, spec.fs, EPOCH_KEY), schema)


def _paired_trials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted trials with both regions' packed epochs on one row: keys, trial_n, pfc, hpc."""
    kept, ep = kept_trials(spark, base_dir)
    acc = accepted(kept, _decisions(spark, base_dir))
    pair = ep.join(acc.select(*KEY), KEY, "left_semi").groupBy(*KEY).agg(
        F.first(F.when(F.col("channel") == "PFC", F.col("samples")), ignorenulls=True).alias("pfc"),
        F.first(F.when(F.col("channel") == "HPC", F.col("samples")), ignorenulls=True).alias("hpc"))
    return pair.join(acc.select(*KEY, "trial_n", "animal", "treatment"), KEY)


def trial_features(spark: SparkSession, base_dir: str, families: tuple[str, ...],
                   spec: FeatureSpec = DEFAULT, more: tuple[str, ...] = ()) -> DataFrame:
    """Per accepted trial: keys, trial_n, ``more`` (animal, treatment) and the requested feature families."""
    keys = [*KEY, "trial_n", *more]
    pair = _paired_trials(spark, base_dir).select(*keys, "pfc", "hpc")
    names = WV.feature_names(spec, families)
    base = StructType([f for f in pair.schema.fields if f.name in keys])
    schema = StructType(base.fields + [StructField(n, DoubleType()) for n in names])
    return pair.mapInPandas(WV.trial_feature_batches(spec, keys, families), schema)


def band_power_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baseline-normalised band power per accepted trial: 16 features per region."""
    return trial_features(spark, base_dir, ("power",))


def ispc_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inter-site phase clustering of PFC and HPC per accepted trial: 10 features."""
    return trial_features(spark, base_dir, ("ispc",))


def pac_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phase-amplitude coupling (PFC power, HPC phase) per accepted trial: 24 features."""
    return trial_features(spark, base_dir, ("pac",))


FILE_KEY = ["recording_id", "event", "trial_n"]


def write_feature_files(features: DataFrame, out_dir: str, spec: FeatureSpec = DEFAULT) -> dict[str, dict[str, str]]:
    """Six headed CSV files per cue (one per feature family), keyed by (recording_id, event, trial_n).

    One write per family, partitioned by cue: ``<out_dir>/<family>/cue=<cue>/``. The trial label
    alone repeats across recordings, so the files carry the full key.
    """
    for name, cols in spec.families().items():
        (features.select("cue", *FILE_KEY, *cols).write.mode("overwrite").option("header", True)
         .partitionBy("cue").csv(f"{out_dir}/{name}"))
    return {cue: {name: f"{out_dir}/{name}/cue={cue}" for name in spec.families()} for cue in CUES}


def lfp_trial_features(spark: SparkSession, base_dir: str, spec: FeatureSpec = DEFAULT, target: str | None = None) -> DataFrame:
    """Raw recordings to the labelled 66-feature trial table, also written as per-cue feature files."""
    feats = trial_features(spark, base_dir, ("power", "ispc", "pac"), spec)
    out = run_folder(spark, "lfp_trial_features", target)
    table = feats.select(*KEY, "trial_n", *spec.feature_columns())
    table.write.mode("overwrite").parquet(f"{out}/table")
    written = spark.read.parquet(f"{out}/table")
    write_feature_files(written, f"{out}/files", spec)
    return written


def score_recorded_trials(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Cue predicted for every accepted presentation from its raw signal, by the saved cue model.

    ``model_path`` names a model saved by the training job; without one that job runs first. Label and
    scores are null where no model could be trained, scores also where a feature is missing.
    """
    features = trial_features(spark, base_dir, ("power", "ispc", "pac"), more=("animal", "treatment"))
    keep = [*KEY, "trial_n", "animal", "treatment"]
    if model_path is None:
        try:
            model_path = train_cue_model(feature_rows(spark, base_dir), run_folder(spark, "cue_model")).model_path
        except NoTrainingRows:
            return features.select(*keep, *[F.lit(None).cast("double").alias(c) for c in ("label", "prediction", "probability")])
    known = None
    for c in FEATURES:
        ok = F.col(c).isNotNull() & ~F.isnan(c)
        known = ok if known is None else known & ok
    scored = score(PipelineModel.load(model_path), features.withColumn("_known", known), [*keep, "_known"])
    probability = F.when(F.col("_known"), F.col("probability"))
    return scored.select(*keep, "label", F.when(probability > 0.5, 1.0).when(probability.isNotNull(), 0.0).alias("prediction"),
                         probability.alias("probability"))


# ---------------------------------------------------------------------------------------------
# Responses over time


def evoked_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean signal after each cue, sample by sample, with its standard error, per treatment and region."""
    kept, epochs = kept_trials(spark, base_dir)
    trials = accepted(kept, _decisions(spark, base_dir)).select(*KEY, "treatment")
    n = F.count("value")
    values = epochs.join(trials, KEY).select("treatment", "cue", "channel", F.posexplode("samples").alias("offset", "value"))
    return values.groupBy("treatment", "cue", "channel", "offset").agg(
        n.alias("n_trials"), F.avg("value").alias("mean_value"), (F.stddev_samp("value") / F.sqrt(n)).alias("sem"))


def _accepted_epochs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Packed epochs of accepted presentations: keys, channel, animal, treatment, samples."""
    kept, epochs = kept_trials(spark, base_dir)
    trials = accepted(kept, _decisions(spark, base_dir)).select(*KEY, "animal", "treatment")
    return epochs.drop("_start").join(trials, KEY)


def epoch_band_power_long(spark: SparkSession, base_dir: str, spec: FeatureSpec = DEFAULT) -> DataFrame:
    """Normalised power per trial, region, frequency and time window, to check band edges and the early/late split."""
    schema = ("recording_id bigint, cue string, event string, channel string, freq int, window string, band string, "
              "norm_power double")
    return _accepted_epochs(spark, base_dir).select(*EPOCH_KEY, "samples").mapInPandas(WV.window_power_batches(spec, EPOCH_KEY), schema)


def mean_power_map(spark: SparkSession, base_dir: str, spec: FeatureSpec = DEFAULT, start: int = 1400) -> DataFrame:
    """Normalised power averaged over trials per frequency and offset from ``start`` on: the table behind a spectrogram.

    Each task adds up its trials per treatment, cue and region before anything is shuffled.
    """
    group = ["treatment", "cue", "channel"]
    schema = "treatment string, cue string, channel string, freq int, offset int, n bigint, total double"
    sums = _accepted_epochs(spark, base_dir).select(*group, "samples").mapInPandas(WV.power_sum_batches(spec, group, start), schema)
    out = sums.groupBy(*group, "freq", "offset").agg(F.sum("n").alias("n_trials"), F.sum("total").alias("_total"))
    return out.select(*group, "freq", "offset", "n_trials", (F.col("_total") / F.col("n_trials")).alias("mean_power"))


def response_sheet(epochs: DataFrame, animals: DataFrame, spec: FeatureSpec = DEFAULT) -> DataFrame:
    """Mean normalised power of packed epochs: one line per animal and cue, one column per region, band and time window.

    Every animal has both lines, also without trials. The columns follow from the band settings, not from the data.
    """
    keys = [*EPOCH_KEY, "animal"]
    schema = ("recording_id bigint, cue string, event string, channel string, animal string, freq int, window string, band string, "
              "norm_power double")
    power = epochs.select(*keys, "samples").mapInPandas(WV.window_power_batches(spec, keys), schema)
    name = F.concat_ws("_", F.lower("channel"), "band", F.substring("window", 1, 1))
    first = (F.col("freq") == spec.low.freqs[0]) & (F.col("window") == "early")
    # At most 32 rows per animal and cue. Both tables below come from it.
    means = power.groupBy("animal", "cue", "channel", name.alias("name")).agg(
        F.avg("norm_power").alias("value"), F.count_if(first).alias("_trials")).checkpoint()
    names = [n for region in spec.regions for n in spec.power_features(region)]
    wide = means.groupBy("animal", "cue").pivot("name", names).agg(F.first("value"))
    trials = means.filter(F.col("channel") == "PFC").groupBy("animal", "cue").agg(F.sum("_trials").alias("_trials"))
    lines = animals.select("animal", "treatment", F.explode(F.array(*[F.lit(c) for c in CUES])).alias("cue"))
    return lines.join(trials, ["animal", "cue"], "left").join(wide, ["animal", "cue"], "left").select(
        "animal", "cue", "treatment", F.coalesce("_trials", F.lit(0)).alias("n_trials"), *names)


def animal_response_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sheet that goes into group statistics: each animal's mean response to each cue over its accepted trials."""
    return response_sheet(_accepted_epochs(spark, base_dir), read_table(spark, base_dir, "animals"))


#: Tasks that share the trials of one animal, cue and region.
SHARES = 4


def decibel_sums(epochs: DataFrame, spec: FeatureSpec = DEFAULT, start: int = 1400) -> DataFrame:
    """Decibels added up over the trials of an animal, cue and region: one row per frequency and share, with arrays over the offsets.

    The trials of a group go to ``SHARES`` tasks at most, so the number of rows depends on the animals, not on the trials or tasks.
    """
    group = ["treatment", "animal", "cue", "channel"]
    schema = "treatment string, animal string, cue string, channel string, freq int, n array<bigint>, total array<double>"
    # The work per byte is high, so the partition count is pinned rather than coalesced by size.
    n_parts = int(epochs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = F.pmod(F.xxhash64(*KEY), F.lit(SHARES))
    return (epochs.repartition(n_parts, *group, share).select(*group, "samples")
            .mapInPandas(WV.decibel_sum_batches(spec, group, start), schema))


def power_contrast(epochs: DataFrame, spec: FeatureSpec = DEFAULT, start: int = 1400) -> DataFrame:
    """Difference in decibels between the responses to coke and to saline per treatment, region, frequency and offset.

    Sums per animal are shuffled as arrays, and all of a frequency meet in one task. An animal counts
    at a point where it has trials of both cues.
    """
    sums = decibel_sums(epochs, spec, start).repartition("treatment", "channel", "freq")
    points = sums.select("treatment", "animal", "cue", "channel", "freq", F.posexplode(F.arrays_zip("n", "total")).alias("_at", "_s"))
    point = ["treatment", "channel", "freq", "_at"]

    def mean(cue: str):
        of = F.col("cue") == cue
        return F.try_divide(F.sum(F.when(of, F.col("_s.total"))), F.sum(F.when(of, F.col("_s.n"))))
    by_animal = points.groupBy(*point, "animal").agg((mean("coke") - mean("saline")).alias("diff")).filter("diff IS NOT NULL")
    out = by_animal.groupBy(*point).agg(F.count("diff").alias("n_animals"), F.avg("diff").alias("diff_db"), F.stddev_samp("diff").alias("_sd"))
    t = F.when((F.col("n_animals") > 1) & (F.col("_sd") > 0), F.col("diff_db") * F.sqrt("n_animals") / F.col("_sd"))
    out = out.withColumn("t", t)
    return out.select("treatment", "channel", "freq", (F.col("_at") + start).alias("offset"), "n_animals", "diff_db", "t",
                      F.when(F.col("t").isNotNull(), t_two_sided_p(F.col("t"), F.col("n_animals") - 1)).alias("p"))


def cue_power_contrast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where in time and frequency the brain responds differently to coke than to saline, with animals as the units."""
    return power_contrast(_accepted_epochs(spark, base_dir))


# ---------------------------------------------------------------------------------------------
# Reference SQL for the epoch chain (DuckDB, over the raw tables)

_PRES_CTE = """
pe AS (SELECT recording_id, lower(trim(cue)) AS cue, event, seq, ts_s FROM cue_events
       WHERE lower(trim(cue)) IN ('coke', 'saline')),
pg AS (SELECT recording_id, cue, event, min(seq) AS first_seq, arg_max(ts_s, seq) AS ts_s FROM pe GROUP BY ALL),
pres AS (SELECT pg.recording_id, pg.cue, pg.event, pg.first_seq,
                CAST(round_even(pg.ts_s * r.fs_hz, 0) AS BIGINT) AS center_idx
         FROM pg LEFT JOIN recordings r USING (recording_id)),
pos AS (SELECT recording_id, idx, max(value) FILTER (WHERE channel = 'PFC') AS pfc,
               max(value) FILTER (WHERE channel = 'HPC') AS hpc, max(value) FILTER (WHERE channel = 'REF') AS ref
        FROM lfp_samples GROUP BY recording_id, idx),
win AS (SELECT recording_id, cue, event, center_idx - 2000 AS start FROM pres WHERE center_idx IS NOT NULL),
wj AS (SELECT win.*, pos.idx, pos.pfc, pos.hpc, pos.ref FROM win JOIN pos
       ON pos.recording_id = win.recording_id AND pos.idx >= win.start AND pos.idx < win.start + 4000),
fullp AS (SELECT recording_id, cue, event FROM wj WHERE pfc IS NOT NULL AND hpc IS NOT NULL AND ref IS NOT NULL
          GROUP BY ALL HAVING count(*) = 4000),
ep AS (SELECT wj.recording_id, wj.cue, wj.event, ch.channel, CAST(wj.idx - wj.start AS INTEGER) AS "offset", wj.idx,
              CASE ch.channel WHEN 'PFC' THEN wj.pfc - wj.ref ELSE wj.hpc - wj.ref END AS value
       FROM wj JOIN fullp USING (recording_id, cue, event) CROSS JOIN (VALUES ('PFC'), ('HPC')) ch(channel)),
rms AS (SELECT recording_id, cue, event, channel, "offset",
               sqrt(avg(value * value) OVER (PARTITION BY recording_id, cue, event, channel ORDER BY "offset"
                                             ROWS BETWEEN CURRENT ROW AND 499 FOLLOWING)) AS rms FROM ep),
med AS (SELECT recording_id, cue, event, channel, median(rms) AS median_rms FROM rms GROUP BY ALL),
flags AS (SELECT m.recording_id, m.cue, m.event, m.channel, m.median_rms, 1.8 * m.median_rms AS threshold,
                 count(*) FILTER (WHERE r.rms > 1.8 * m.median_rms)::BIGINT AS n_flagged,
                 min(r."offset") FILTER (WHERE r.rms > 1.8 * m.median_rms) AS first_flagged,
                 max(r."offset") FILTER (WHERE r.rms > 1.8 * m.median_rms) AS last_flagged
          FROM med m JOIN rms r USING (recording_id, cue, event, channel) GROUP BY ALL),
status AS (SELECT p.recording_id, p.cue, p.event, p.center_idx,
                  CASE WHEN f.recording_id IS NULL THEN 'short'
                       WHEN (SELECT max(n_flagged) FROM flags g WHERE g.recording_id = p.recording_id AND g.cue = p.cue
                             AND g.event = p.event) > 0 THEN 'artifact' ELSE 'kept' END AS status
           FROM pres p LEFT JOIN fullp f USING (recording_id, cue, event) WHERE p.center_idx IS NOT NULL),
toks AS (SELECT recording_id, string_split(session_name, '_') AS t FROM recordings),
cat AS (SELECT toks.recording_id, list_filter(t, lambda x: contains(x, 'rat'))[1] AS animal,
               list_filter(t, lambda x: starts_with(x, 'Ephys'))[1] AS ephys, a.treatment
        FROM toks LEFT JOIN animals a ON a.animal = list_filter(t, lambda x: contains(x, 'rat'))[1]),
kept AS (SELECT s.recording_id, s.cue, s.event,
                (row_number() OVER (PARTITION BY s.recording_id, s.cue ORDER BY p.first_seq, s.recording_id, s.cue, s.event) - 1)::INTEGER AS trial
         FROM status s JOIN pres p USING (recording_id, cue, event) WHERE s.status = 'kept'),
store AS (SELECT k.*, c.ephys || '_' || c.animal || '_trial' || k.trial AS trial_n, c.animal, c.treatment
          FROM kept k JOIN cat c USING (recording_id)),
rv AS (SELECT DISTINCT recording_id, cue, event, channel, keep, reviewer, reviewed_at FROM trial_reviews),
dec AS (SELECT recording_id, cue, event, channel, arg_max(keep, reviewed_at) AS keep FROM rv GROUP BY ALL),
acc AS (SELECT s.* FROM store s WHERE (SELECT count(*) FROM dec d WHERE d.recording_id = s.recording_id
          AND d.cue = s.cue AND d.event = s.event AND d.channel IN ('PFC', 'HPC') AND d.keep) = 2)
"""

EXTRACT_EPOCHS_SQL = "WITH " + _PRES_CTE + "SELECT * FROM ep"
SLIDING_RMS_SQL = "WITH " + _PRES_CTE + "SELECT * FROM rms"
FLAG_ARTIFACTS_SQL = "WITH " + _PRES_CTE + "SELECT * FROM flags"
EPOCH_RMS_SQL = "WITH " + _PRES_CTE + """
SELECT recording_id, cue, event, channel, sqrt(avg(value * value)) AS rms, median(value) AS median_value
FROM ep GROUP BY ALL
"""
REJECT_ARTIFACT_TRIALS_SQL = "WITH " + _PRES_CTE + "SELECT * FROM status"
REJECTION_REPORT_SQL = "WITH " + _PRES_CTE + """
SELECT p.recording_id, p.cue, count(*)::BIGINT AS n_presentations,
       count(*) FILTER (WHERE p.center_idx IS NULL)::BIGINT AS n_untimed,
       count(*) FILTER (WHERE s.status = 'short')::BIGINT AS n_short,
       count(*) FILTER (WHERE s.status = 'artifact')::BIGINT AS n_artifact,
       count(*) FILTER (WHERE s.status = 'kept')::BIGINT AS n_kept
FROM pres p LEFT JOIN status s USING (recording_id, cue, event) GROUP BY ALL
"""
RECORDING_CATALOG_SQL = """
WITH toks AS (SELECT *, string_split(session_name, '_') AS t FROM recordings)
SELECT recording_id, session_name, list_filter(t, lambda x: contains(x, 'rat'))[1] AS animal,
       CASE WHEN regexp_matches(t[1], '^CUE[0-9]+$') THEN CAST(substr(t[1], 4) AS INTEGER) END AS cue_day,
       a.treatment, started_at, fs_hz
FROM toks LEFT JOIN animals a ON a.animal = list_filter(t, lambda x: contains(x, 'rat'))[1]
"""
APPLY_TRIAL_REVIEWS_SQL = "WITH " + _PRES_CTE + "SELECT recording_id, cue, event, trial, trial_n, treatment FROM acc"
REVIEW_KEY_MISMATCHES_SQL = "WITH " + _PRES_CTE + """,
dec_all AS (SELECT recording_id, cue, event, channel, arg_max(keep, reviewed_at) AS keep FROM rv GROUP BY ALL)
SELECT s.recording_id, s.cue, s.event, ch.channel, 'no_decision' AS problem
FROM store s CROSS JOIN (VALUES ('PFC'), ('HPC')) ch(channel)
WHERE NOT EXISTS (SELECT 1 FROM dec_all d WHERE d.recording_id = s.recording_id AND d.cue = s.cue AND d.event = s.event
                  AND d.channel = ch.channel AND d.keep IS NOT NULL)
UNION ALL
SELECT d.recording_id, d.cue, d.event, d.channel, 'no_trial' AS problem FROM dec_all d
WHERE NOT EXISTS (SELECT 1 FROM store s WHERE s.recording_id = d.recording_id AND s.cue = d.cue AND s.event = d.event)
"""
TRIAL_COUNTS_BY_CONDITION_SQL = "WITH " + _PRES_CTE + """
SELECT g.treatment, g.cue,
       (SELECT count(*) FROM store s WHERE s.treatment = g.treatment AND s.cue = g.cue)::BIGINT AS n_kept,
       (SELECT count(*) FROM acc a WHERE a.treatment = g.treatment AND a.cue = g.cue)::BIGINT AS n_accepted
FROM (SELECT DISTINCT treatment FROM animals) t(treatment) CROSS JOIN (VALUES ('coke'), ('saline')) c(cue)
     CROSS JOIN LATERAL (SELECT t.treatment AS treatment, c.cue AS cue) g
"""
