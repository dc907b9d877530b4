"""Plan checks: no row-at-a-time Python UDFs and no unpartitioned windows over rows."""

import os

import pytest

from flowsieve.plans import flows as flows_jobs
from flowsieve.plans import scores as scores_jobs

JOBS = {
    "evaluate_model_scores": scores_jobs.evaluate_model_scores,
    "roc_curve_points": scores_jobs.roc_curve_points,
    "top_alerts": scores_jobs.top_alerts,
    "prediction_summary": scores_jobs.prediction_summary,
    "shuffle_rows": flows_jobs.shuffle_rows,
    "stratified_kfold": flows_jobs.stratified_kfold,
    "naive_bayes_score_flows": flows_jobs.naive_bayes_score_flows,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, data_root, name):
    plan = _plan(JOBS[name](spark, os.path.join(data_root, "sf0.01")))
    assert "BatchEvalPython" not in plan
    for line in plan.splitlines():
        if "Window [" in line:
            assert "], [], [" not in line, line


def test_scans_prune_columns(spark, data_root):
    plan = _plan(flows_jobs.capture_file_counts(spark, os.path.join(data_root, "sf0.01")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "source_file" in scan and "flow_duration" not in scan
