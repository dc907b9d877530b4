"""Upload parsing and run-record parsing on small made-up inputs with odd rows."""

import json
from flowsieve.sources.runs import latest_per_model, parse_runs
from flowsieve.plans.runs import gate, winners


def _lines(spark, rows):
    return spark.createDataFrame(
        rows, "upload_id long, received_at timestamp, file_name string, model_name string, line_no long, line string")


def _upload(uid, header, data, ts):
    rows = [(uid, ts, f"u{uid}.csv", None, 0, ",".join(header))]
    rows += [(uid, ts, f"u{uid}.csv", None, i + 1, ",".join(r)) for i, r in enumerate(data)]
    return rows


def _body(name, f1, auc=0.9, acc=0.95, fpr=0.01, truncated=False):
    body = json.dumps({"name": name, "best_params": {"clf__alpha": 1e-07, "hidden": [128, 64], "m": None,
                                                     "g": "scale"},
                       "best_cv_score": None, "fit_seconds": 120.0, "n_train_used": 10, "n_test": 5,
                       "test_metrics": {"accuracy": acc, "precision": 0.5, "recall": 0.5, "f1": f1, "auc": auc,
                                        "tpr": 0.5, "fpr": fpr,
                                        "confusion_matrix": {"tn": 1, "fp": 1, "fn": 1, "tp": 2}}}, indent=2)
    return body[: len(body) // 2] if truncated else body


def test_run_records_parse_merge_gate_and_winner(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 3, 2)
    rows = [(1, 9, "rf_metrics.json", t0, _body("rf", 0.9, auc=None)),
            (2, 9, "mlp_metrics.json", t0, _body("mlp", 0.9, auc=0.98)),
            (3, 9, "nb_metrics.json", t0, _body("nb", 0.9, auc=0.99, acc=0.91, fpr=0.05)),
            (4, 9, "nb_metrics.json", t0 + dt.timedelta(hours=1), _body("nb", 0.8, acc=0.90, fpr=0.05)),
            (5, 9, "svm_metrics.json", t0, _body("svm", 0.99, truncated=True))]
    raw = spark.createDataFrame(rows, "run_id long, experiment_id long, file_name string, written_at timestamp, "
                                      "body string")
    valid, bad = parse_runs(raw)
    assert [r.run_id for r in bad.collect()] == [5]
    params = valid.filter("run_id = 1").first().best_params
    assert params == {"clf__alpha": "1e-07", "hidden": "[128, 64]", "m": "null", "g": "scale"}
    latest = latest_per_model(valid)
    by_name = {r.name: r for r in latest.collect()}
    assert by_name["nb"].run_id == 4
    verdicts = {r.name: r.verdict for r in gate(latest).collect()}
    assert verdicts["nb"] == "FAIL" and verdicts["rf"] == "PASS"
    w = winners(latest).first()
    assert w.winner == "mlp" and w.version == "mlp-v1"


def test_merging_runs_in_batches_matches_one_merge(spark):
    import datetime as dt
    from flowsieve.sources.runs import merge_runs
    t0 = dt.datetime(2026, 3, 2)
    rows = [(i, 9 + i % 2, f"m{i % 3}_metrics.json", t0 + dt.timedelta(minutes=i), _body(f"m{i % 3}", i / 10))
            for i in range(8)]
    raw = spark.createDataFrame(rows, "run_id long, experiment_id long, file_name string, written_at timestamp, "
                                      "body string")
    valid, _ = parse_runs(raw)
    once = {(r.experiment_id, r.name): r.run_id for r in merge_runs(None, valid).collect()}
    first = merge_runs(None, valid.filter("run_id >= 4"))
    twice = merge_runs(first, valid.filter("run_id < 6"))
    assert {(r.experiment_id, r.name): r.run_id for r in twice.collect()} == once


def test_runs_table_upsert_versions(spark, data_root):
    import os
    import tempfile
    from flowsieve.plans.runs import upsert_runs_table
    raw = spark.read.parquet(os.path.join(data_root, "sf0.01", "training_runs.parquet"))
    valid, _ = parse_runs(raw)
    table = os.path.join(tempfile.mkdtemp(prefix="runs-table-"), "runs")
    upsert_runs_table(spark, valid.filter("run_id % 2 = 0"), table)
    second = upsert_runs_table(spark, valid.filter("run_id % 2 = 1"), table)
    want = {(r.experiment_id, r.name): r.run_id for r in latest_per_model(valid).collect()}
    assert {(r.experiment_id, r.name): r.run_id for r in second.collect()} == want
    assert sorted(os.listdir(table)) == ["version=0", "version=1"]
