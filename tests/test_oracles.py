"""Jobs whose result SQL can state exactly, compared with DuckDB over the same Parquet tables."""

import pytest

from conftest import sf_dir
from oracle import assert_same
from trialframe.plans import cohort, cues, nuclei, recordings

CASES = [
    (cohort.ingest_visits, cohort.INGEST_VISITS_SQL),
    (cohort.cohort_trend_summary, cohort.COHORT_TREND_SUMMARY_SQL),
    (cohort.latest_visit_per_subject, cohort.LATEST_VISIT_PER_SUBJECT_SQL),
    (cohort.subject_model_table, cohort.SUBJECT_MODEL_TABLE_SQL),
    (cohort.impute_visit_gaps, cohort.IMPUTE_VISIT_GAPS_SQL),
    (cohort.incomplete_visits, cohort.INCOMPLETE_VISITS_SQL),
    (cohort.dementia_binary_label, cohort.DEMENTIA_BINARY_LABEL_SQL),
    (cohort.first_visits_preview, cohort.FIRST_VISITS_PREVIEW_SQL),
    (cohort.visit_histogram, cohort.VISIT_HISTOGRAM_SQL),
    (cohort.visit_density, cohort.VISIT_DENSITY_SQL),
    (cohort.visit_box_summary, cohort.VISIT_BOX_SUMMARY_SQL),
    (cohort.visit_pair_density, cohort.VISIT_PAIR_DENSITY_SQL),
    (cohort.visit_pair_panel, cohort.VISIT_PAIR_PANEL_SQL),
    (cohort.visit_corr_matrix, cohort.VISIT_CORR_MATRIX_SQL),
    (cohort.visit_corr_by_cohort, cohort.VISIT_CORR_BY_COHORT_SQL),
    (nuclei.nuclei_long, nuclei.NUCLEI_LONG_SQL),
    (nuclei.nuclei_corr_matrix, nuclei.NUCLEI_CORR_MATRIX_SQL),
    (cues.cue_label_index, cues.CUE_LABEL_INDEX_SQL),
    (recordings.load_lfp_samples, recordings.LOAD_LFP_SAMPLES_SQL),
    (recordings.recording_quality_report, recordings.RECORDING_QUALITY_REPORT_SQL),
    (recordings.channel_median_by_recording, recordings.CHANNEL_MEDIAN_BY_RECORDING_SQL),
    (recordings.channel_pair_correlation, recordings.CHANNEL_PAIR_CORRELATION_SQL),
    (recordings.rereference_samples, recordings.REREFERENCE_SAMPLES_SQL),
    (recordings.load_cue_events, recordings.LOAD_CUE_EVENTS_SQL),
    (recordings.event_timing_audit, recordings.EVENT_TIMING_AUDIT_SQL),
    (recordings.upsert_trial_reviews, recordings.UPSERT_TRIAL_REVIEWS_SQL),
    (recordings.recording_gap_report, recordings.RECORDING_GAP_REPORT_SQL),
    (recordings.extract_epochs, recordings.EXTRACT_EPOCHS_SQL),
    (recordings.sliding_rms, recordings.SLIDING_RMS_SQL),
    (recordings.flag_artifacts, recordings.FLAG_ARTIFACTS_SQL),
    (recordings.epoch_rms, recordings.EPOCH_RMS_SQL),
    (recordings.reject_artifact_trials, recordings.REJECT_ARTIFACT_TRIALS_SQL),
    (recordings.rejection_report, recordings.REJECTION_REPORT_SQL),
    (recordings.recording_catalog, recordings.RECORDING_CATALOG_SQL),
    (recordings.apply_trial_reviews, recordings.APPLY_TRIAL_REVIEWS_SQL),
    (recordings.review_agreement, recordings.REVIEW_AGREEMENT_SQL),
    (recordings.review_key_mismatches, recordings.REVIEW_KEY_MISMATCHES_SQL),
    (recordings.trial_counts_by_condition, recordings.TRIAL_COUNTS_BY_CONDITION_SQL),
    (cohort.dementia_free_survival, cohort.DEMENTIA_FREE_SURVIVAL_SQL),
    (cohort.visit_group_ellipse, cohort.VISIT_GROUP_ELLIPSE_SQL),
    (cohort.visits_profile, cohort.VISITS_PROFILE_SQL),
    (cues.cue_feature_profile, cues.CUE_FEATURE_PROFILE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, job, sql, sf):
    base = sf_dir(sf)
    assert_same(job(spark, base), base, sql)
