"""Every job whose result SQL can state exactly, against that SQL run in DuckDB."""

from datetime import datetime
from functools import partial

import pytest

from burnwatch.plans import batch, conform, evaluation, history, reports, scoring, training
from burnwatch.operators.columns import NullKeyError
from tests.compare import assert_same, duck

PAIRS = {
    "sleep_band_burnout_counts": (reports.sleep_band_burnout_counts, reports.SLEEP_BAND_BURNOUT_COUNTS_SQL),
    "burnout_rate_by_segment": (reports.burnout_rate_by_segment, reports.BURNOUT_RATE_BY_SEGMENT_SQL),
    "latest_prediction_per_employee": (reports.latest_prediction_per_employee,
                                       reports.LATEST_PREDICTION_PER_EMPLOYEE_SQL),
    "employee_risk_view": (reports.employee_risk_view, reports.EMPLOYEE_RISK_VIEW_SQL),
    "prediction_daily_trend": (reports.prediction_daily_trend, reports.PREDICTION_DAILY_TREND_SQL),
    "monthly_logged_auc": (reports.monthly_logged_auc, reports.MONTHLY_LOGGED_AUC_SQL),
    "retraining_trigger": (reports.retraining_trigger, reports.RETRAINING_TRIGGER_SQL),
    "current_risk_alerts": (reports.current_risk_alerts, reports.CURRENT_RISK_ALERTS_SQL),
    "stale_silver_rows": (reports.stale_silver_rows, reports.STALE_SILVER_ROWS_SQL),
    "reupload_duplicates": (reports.reupload_duplicates, reports.REUPLOAD_DUPLICATES_SQL),
    "roc_auc": (evaluation.roc_auc, evaluation.ROC_AUC_SQL),
    "confusion_counts": (evaluation.confusion_counts, evaluation.CONFUSION_COUNTS_SQL),
    "classification_report": (evaluation.classification_report, evaluation.CLASSIFICATION_REPORT_SQL),
    "risk_decile": (evaluation.risk_decile_job, evaluation.RISK_DECILE_SQL),
    "quantile_bin": (evaluation.quantile_bin_job, evaluation.QUANTILE_BIN_SQL),
    "decile_summary": (evaluation.decile_summary, evaluation.DECILE_SUMMARY_SQL),
    "decile_rates": (evaluation.decile_rates, evaluation.DECILE_RATES_SQL),
    "decile_report": (evaluation.decile_report, evaluation.DECILE_REPORT_SQL),
    "threshold_label": (evaluation.threshold_label_job, evaluation.THRESHOLD_LABEL_SQL),
    "roc_curve": (evaluation.roc_curve, evaluation.ROC_CURVE_SQL),
    "normalize_flag": (conform.normalize_flag_job, conform.NORMALIZE_FLAG_SQL),
    "sleep_band": (conform.sleep_band_job, conform.SLEEP_BAND_SQL),
    "impute_median": (conform.impute_median, conform.IMPUTE_MEDIAN_SQL),
    "drop_incomplete_rows": (conform.drop_incomplete_rows, conform.DROP_INCOMPLETE_ROWS_SQL),
    "alias_model_names": (conform.alias_model_names, conform.ALIAS_MODEL_NAMES_SQL),
    "rename_present_columns": (conform.rename_present_columns, conform.RENAME_PRESENT_COLUMNS_SQL),
    "select_present_columns": (conform.select_present_columns, conform.SELECT_PRESENT_COLUMNS_SQL),
    "preview_rows": (conform.preview_rows, conform.PREVIEW_ROWS_SQL),
    "skipped_existing_keys": (conform.skipped_existing_keys, conform.SKIPPED_EXISTING_KEYS_SQL),
    "dedupe_first_wins": (conform.dedupe_first_wins, conform.DEDUPE_FIRST_WINS_SQL),
    "require_employee_key": (conform.require_employee_key, conform.REQUIRE_EMPLOYEE_KEY_SQL),
    "guard_training_input": (conform.guard_training_input, conform.GUARD_TRAINING_INPUT_SQL),
    "score_rows": (scoring.score_rows, scoring.SCORE_ROWS_SQL),
    "score_with_latest_model": (scoring.score_with_latest_model, scoring.SCORE_WITH_LATEST_MODEL_SQL),
    "model_version_auc": (scoring.model_version_auc, scoring.MODEL_VERSION_AUC_SQL),
    "survey_risk_deciles": (scoring.survey_risk_deciles, scoring.SURVEY_RISK_DECILES_SQL),
    "dedupe_redelivered_messages": (scoring.dedupe_redelivered_messages,
                                    scoring.DEDUPE_REDELIVERED_MESSAGES_SQL),
    "stamp_batch_time": (partial(scoring.stamp_batch_time, at=datetime(2026, 12, 1)),
                         scoring.STAMP_BATCH_TIME_SQL),
    "insert_if_absent": (batch.insert_if_absent, batch.INSERT_IF_ABSENT_SQL),
    "silver_conform": (batch.silver_conform, batch.SILVER_CONFORM_SQL),
    "gold_publish": (batch.gold_publish, batch.GOLD_PUBLISH_SQL),
    "survey_batch_refresh": (batch.survey_batch_refresh, batch.SURVEY_BATCH_REFRESH_SQL),
    "run_summary": (batch.run_summary, batch.RUN_SUMMARY_SQL),
    "training_extract": (batch.training_extract, batch.TRAINING_EXTRACT_SQL),
    "scan_with_fallback": (batch.scan_with_fallback, batch.SCAN_WITH_FALLBACK_SQL),
    "export_csv": (batch.export_csv, batch.EXPORT_CSV_SQL),
    "append_by_name": (batch.append_by_name, batch.APPEND_BY_NAME_SQL),
    "latest_survey_file": (batch.latest_survey_file, batch.LATEST_SURVEY_FILE_SQL),
    "latest_predictions_file": (batch.latest_predictions_file, batch.LATEST_PREDICTIONS_FILE_SQL),
    "bronze_ingest": (batch.bronze_ingest, batch.BRONZE_INGEST_SQL),
    "scan_survey_csv": (batch.scan_survey_csv, batch.SCAN_SURVEY_CSV_SQL),
    "prepare_features": (training.prepare_features, training.PREPARE_FEATURES_SQL),
    "standard_scale": (training.standard_scale, training.STANDARD_SCALE_SQL),
    "export_quality_report": (reports.export_quality_report, reports.EXPORT_QUALITY_REPORT_SQL),
    "label_coverage_by_month": (reports.label_coverage_by_month, reports.LABEL_COVERAGE_BY_MONTH_SQL),
    "prediction_drift_by_segment": (reports.prediction_drift_by_segment,
                                    reports.PREDICTION_DRIFT_BY_SEGMENT_SQL),
    "prediction_outcomes": (history.prediction_outcomes, history.PREDICTION_OUTCOMES_SQL),
    "prediction_outcomes_in_ranges": (partial(history.prediction_outcomes, rows_per_range=97),
                                      history.PREDICTION_OUTCOMES_SQL),
    "employee_answer_history": (history.employee_answer_history, history.EMPLOYEE_ANSWER_HISTORY_SQL),
    "employee_answer_history_in_ranges": (partial(history.employee_answer_history, rows_per_range=97),
                                          history.EMPLOYEE_ANSWER_HISTORY_SQL),
    "warning_lead_time": (history.warning_lead_time, history.WARNING_LEAD_TIME_SQL),
    "warning_lead_time_in_ranges": (partial(history.warning_lead_time, rows_per_range=97),
                                    history.WARNING_LEAD_TIME_SQL),
    "explain_risk_scores": (scoring.explain_risk_scores, scoring.EXPLAIN_RISK_SCORES_SQL),
    "unknown_feature_values": (scoring.unknown_feature_values, scoring.UNKNOWN_FEATURE_VALUES_SQL),
}

ORDERED = {"decile_report"}

# Keyed silver loads reject the whole load when a survey line has no employee id.
KEYED_LOADS = {"insert_if_absent", "silver_conform", "survey_batch_refresh", "run_summary"}


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    job, sql = PAIRS[name]
    con = duck(data_dir)
    null_keys = con.sql("SELECT count(*) FROM survey_responses WHERE EmployeeID IS NULL").fetchall()[0][0]
    if name in KEYED_LOADS and null_keys:
        with pytest.raises(NullKeyError):
            job(spark, data_dir).collect()
        return
    assert_same(job(spark, data_dir), con, sql, ordered=name in ORDERED)
