"""Physical-plan checks: jobs stay in the JVM (no Python evaluation nodes), scans read only
the needed columns, and filters reach the Parquet scan."""

import contextlib
import io

import pytest

from burnwatch.plans import conform, evaluation, reports, scoring

JOBS = [reports.sleep_band_burnout_counts, reports.latest_prediction_per_employee,
        reports.monthly_logged_auc, reports.stale_silver_rows, reports.reupload_duplicates,
        evaluation.roc_auc, evaluation.roc_curve, evaluation.decile_summary,
        evaluation.risk_decile_job, conform.dedupe_first_wins, scoring.score_rows,
        scoring.model_version_auc, scoring.predict_message_batch, scoring.score_requests]


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_snapshots_are_repaired_and_scored_without_python(spark, sf001):
    for job in (reports.repair_raw_features, scoring.retry_failed_predictions):
        assert "Python" not in plan_of(job(spark, sf001))


def test_new_ids_need_no_sort(spark, sf001):
    plan = plan_of(scoring.assign_prediction_ids(spark, sf001))
    assert "Sort" not in plan and "rangepartitioning" not in plan


def test_scans_are_pruned_and_filtered(spark, sf001):
    plan = plan_of(reports.latest_prediction_per_employee(spark, sf001))
    assert "ReadSchema: struct<id_pred:bigint,id_funcionario:bigint,prediction:int," \
           "probability:double,predicted_at:timestamp_ntz>" in plan
    assert "raw_features" not in plan.split("ReadSchema")[1].splitlines()[0]
    assert "PushedFilters: [IsNotNull(id_funcionario)]" in plan
