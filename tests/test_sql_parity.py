"""Jobs with a plain-SQL statement of their result must agree with DuckDB."""

import pytest

from leadspark.functions import features as fx
from leadspark.operators import enrich, evaluate, labels, monitor, profile, ranking
from leadspark.operators.contact_state import LATEST_CONTACT_STATE_SQL, LEAD_STATE_HISTORY_SQL
from leadspark.plans import contacts, drift, features, logs, outcomes, prepare, runs, scores
from leadspark.sources.contacts import standardize_column_names_job
from leadspark.sources.enrichment import PARSE_ENRICHMENT_RESPONSES_SQL
from leadspark.sources.logs import PARSED_PREDICTIONS_SQL, PARSED_REQUESTS_SQL

from helpers import duck, same_rows

CASES = [
    (outcomes.weekly_outreach_list, outcomes.WEEKLY_OUTREACH_LIST_SQL),
    (outcomes.shadow_model_comparison, outcomes.SHADOW_MODEL_COMPARISON_SQL),
    (contacts.lead_state_history, LEAD_STATE_HISTORY_SQL),
    (scores.score_calibration, ranking.SCORE_CALIBRATION_SQL),
    (contacts.labelled, labels.LABEL_ENGAGEMENT_SQL),
    (contacts.label_summary, labels.LABEL_SUMMARY_SQL),
    (contacts.latest_contact_state, LATEST_CONTACT_STATE_SQL),
    (contacts.latest_contact_state_batch, LATEST_CONTACT_STATE_SQL),
    (contacts.drop_personal_data_job, contacts.DROP_PERSONAL_DATA_SQL),
    (contacts.value_frequencies, profile.VALUE_FREQUENCIES_SQL),
    (contacts.skill_frequencies, profile.SKILL_FREQUENCIES_SQL),
    (contacts.engagement_rate_by_category, profile.ENGAGEMENT_RATE_BY_INDUSTRY_SQL),
    (contacts.campaign_performance, labels.CAMPAIGN_PERFORMANCE_SQL),
    (contacts.stratified_split, contacts.SPLIT_SQL),
    (contacts.baseline_classifier, contacts.BASELINE_CLASSIFIER_SQL),
    (contacts.data_profile, contacts.DATA_PROFILE_SQL),
    (standardize_column_names_job, contacts.STANDARDIZE_COLUMN_NAMES_SQL),
    (contacts.stratified_folds, contacts.FOLDS_SQL),
    (contacts.class_weights, contacts.CLASS_WEIGHTS_SQL),
    (contacts.baseline_sample, contacts.BASELINE_SAMPLE_SQL),
    (scores.rank_leads, ranking.RANK_LEADS_SQL),
    (scores.prediction_labels, ranking.PREDICTION_LABELS_SQL),
    (scores.precision_recall_curve, ranking.PRECISION_RECALL_CURVE_SQL),
    (scores.roc_curve, ranking.ROC_CURVE_SQL),
    (scores.ranking_quality, ranking.RANKING_QUALITY_SQL),
    (scores.precision_at_k, ranking.PRECISION_AT_K_SQL),
    (scores.threshold_for_precision, ranking.THRESHOLD_FOR_PRECISION_SQL),
    (scores.evaluate_classifier, scores.EVALUATE_CLASSIFIER_SQL),
    (scores.classification_report, scores.CLASSIFICATION_REPORT_SQL),
    (scores.ab_test_assignment, scores.AB_TEST_ASSIGNMENT_SQL),
    (features.text_features, fx.TEXT_FEATURES_SQL),
    (features.company_features, fx.COMPANY_FEATURES_SQL),
    (features.location_features, fx.LOCATION_FEATURES_SQL),
    (features.interaction_flags, fx.INTERACTION_FLAGS_SQL),
    (features.profile_completeness, fx.PROFILE_COMPLETENESS_SQL),
    (scores.priority_tiers, ranking.PRIORITY_TIERS_SQL),
    (scores.top_k_leads, ranking.TOP_K_LEADS_SQL),
    (scores.leads_above_threshold, ranking.LEADS_ABOVE_THRESHOLD_SQL),
    (scores.batch_summary, ranking.BATCH_SUMMARY_SQL),
    (scores.compare_scorings, ranking.COMPARE_SCORINGS_SQL),
    (runs.summarize_runs, evaluate.SUMMARIZE_RUNS_SQL),
    (runs.best_run, evaluate.BEST_RUN_SQL),
    (logs.parse_prediction_log, PARSED_PREDICTIONS_SQL),
    (logs.parse_request_log, PARSED_REQUESTS_SQL),
    (logs.score_stats, monitor.SCORE_STATS_SQL),
    (logs.inference_latency_stats, monitor.INFERENCE_LATENCY_STATS_SQL),
    (logs.uptime_stats, monitor.UPTIME_STATS_SQL),
    (logs.score_histogram, monitor.SCORE_HISTOGRAM_SQL),
    (logs.recent_predictions, monitor.RECENT_PREDICTIONS_SQL),
    (logs.recent_in_score_range, monitor.RECENT_IN_SCORE_RANGE_SQL),
    (logs.monitoring_summary, monitor.MONITORING_SUMMARY_SQL),
    (logs.endpoint_latency_stats, monitor.ENDPOINT_LATENCY_STATS_SQL),
    (logs.health_windows, monitor.HEALTH_WINDOWS_SQL),
    (logs.engagement_rate_alert, monitor.ENGAGEMENT_RATE_ALERT_SQL),
    (logs.health_check_alerts, monitor.HEALTH_CHECK_ALERTS_SQL),
    (prepare.parse_enrichment, PARSE_ENRICHMENT_RESPONSES_SQL),
    (drift.cramers_v_drift, drift.CRAMERS_V_DRIFT_SQL),
    (drift.psi_drift, drift.PSI_DRIFT_SQL),
    (drift.distance_drift, drift.DISTANCE_DRIFT_SQL),
    (prepare.enrichment_cost_report, enrich.COST_REPORT_SQL),
    (prepare.enrichment_budget_admission, enrich.BUDGET_ADMISSION_SQL),
    (prepare.enrichment_coverage, enrich.coverage_sql(PARSE_ENRICHMENT_RESPONSES_SQL)),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    got = [tuple(r) for r in job(spark, folder).collect()]
    want = duck(folder).execute(sql).fetchall()
    assert same_rows(got, want), (len(got), len(want))
