"""Reports over the score log, compared with plain Python over the same tables."""

import json
import math
import os
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from flowsieve.operators import evaluation as E
from flowsieve.plans import scores

KEY = ("model_name", "model_version")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def log(data_dir):
    """Per model key the scored flows as (flow_id, y, p), and each flow's duration."""
    con = duckdb.connect()
    flows = con.execute(f"select flow_id, label, flow_duration from '{data_dir}/flow_records.parquet'").fetchall()
    rows = con.execute("select distinct model_name, model_version, flow_id, score "
                       f"from '{data_dir}/flow_scores.parquet' where score is not null").fetchall()
    span = defaultdict(list)
    for name, version, _, score in rows:
        span[name, version].append(score)
    truth = defaultdict(list)
    for flow, label, duration in flows:
        truth[flow].append((int((label or "").upper() != "BENIGN"), duration))
    out = defaultdict(list)
    for name, version, flow, score in rows:
        low, high = min(span[name, version]), max(span[name, version])
        p = (score - low) / (high - low + 1e-9) if name == "svm_rbf" else score
        out[name, version] += [(flow, y, p, duration) for y, duration in truth.get(flow, [])]
    return {key: rows for key, rows in out.items() if rows}


def cells(rows):
    count = lambda y, flag: sum(r[1] == y and (r[2] >= 0.5) == flag for r in rows)
    return count(0, False), count(0, True), count(1, False), count(1, True)


def auc(rows):
    pos, neg = [r[2] for r in rows if r[1]], [r[2] for r in rows if not r[1]]
    if not pos or not neg:
        return None
    return sum((a > b) + (a == b) / 2 for a in pos for b in neg) / (len(pos) * len(neg))


def close(a, b):
    return a is b if a is None or b is None else math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def share(a, b):
    return a / b if b else 0.0


def test_score_report(spark, data_dir, log, tmp_path):
    out = str(tmp_path / "report")
    got = {(r.model_name, r.model_version): r for r in scores.score_report(spark, data_dir, out).collect()}
    assert set(got) == set(log)
    for key, rows in log.items():
        r, (tn, fp, fn, tp) = got[key], cells(rows)
        assert (r.n_rows, r.tn, r.fp, r.fn, r.tp, r.malicious, r.benign) == (len(rows), tn, fp, fn, tp, fp + tp, tn + fn)
        assert close(r.auc, auc(rows)) and close(r.precision, share(tp, tp + fp)) and close(r.recall, share(tp, tp + fn))
        if r.auc is None:
            assert r.roc_fpr is None
            continue
        assert len(r.roc_fpr) == len(r.roc_tpr) <= 120
        assert (r.roc_fpr[0], r.roc_tpr[0], r.roc_fpr[-1], r.roc_tpr[-1]) == (0, 0, 1, 1)
        assert r.roc_fpr == sorted(r.roc_fpr) and r.roc_tpr == sorted(r.roc_tpr)
    written = [json.loads(line) for name in os.listdir(out) if name.endswith(".json")
               for line in open(os.path.join(out, name), encoding="utf-8")]
    assert {(r["model_name"], r["model_version"]): r["tp"] for r in written} == {key: r.tp for key, r in got.items()}


def test_confusion_margins(spark, data_dir, log):
    got = {tuple(r[:4]): (r.n, r.pct_of_truth) for r in scores.confusion_margins(spark, data_dir).collect()}
    expected = {}
    for key, rows in log.items():
        tn, fp, fn, tp = cells(rows)
        for truth, (benign, malicious) in {"Benign": (tn, fp), "Malicious": (fn, tp), None: (tn + fn, fp + tp)}.items():
            total = benign + malicious
            for predicted, n in {"Benign": benign, "Malicious": malicious, None: total}.items():
                expected[(*key, truth, predicted)] = (n, 100 * n / total if truth and total else None)
    assert got.keys() == expected.keys()
    for cell, (n, pct) in expected.items():
        assert got[cell][0] == n and close(got[cell][1], pct), cell


def test_classification_report(spark, data_dir, log):
    got = {tuple(r[:3]): tuple(r[3:]) for r in scores.classification_report(spark, data_dir).collect()}
    assert len(got) == 5 * len(log)
    for key, rows in log.items():
        tn, fp, fn, tp = cells(rows)
        benign = (share(tn, tn + fn), share(tn, tn + fp), share(2 * tn, 2 * tn + fn + fp), tn + fp)
        malicious = (share(tp, tp + fp), share(tp, tp + fn), share(2 * tp, 2 * tp + fn + fp), fn + tp)
        n = len(rows)
        expected = {"Benign": benign, "Malicious": malicious, "accuracy": (None, None, (tn + tp) / n, n),
                    "macro avg": (*[(a + b) / 2 for a, b in zip(benign[:3], malicious)], n),
                    "weighted avg": (*[(a * benign[3] + b * malicious[3]) / n for a, b in zip(benign[:3], malicious)], n)}
        for label, values in expected.items():
            assert all(map(close, got[(*key, label)], values)), (key, label)


def test_models_are_compared_on_common_flows(spark, data_dir, log):
    latest = defaultdict(dict)
    for (name, _), rows in sorted(log.items()):
        for flow, y, p, _ in rows:
            latest[flow][name] = (flow, y, p)
    common = [by_name for by_name in latest.values() if set(scores.MODEL_NAMES) <= set(by_name)]
    for r in scores.compare_models_common(spark, data_dir).collect():
        rows = [by_name[r.model_name] for by_name in common]
        tn, fp, fn, tp = cells(rows)
        assert (r.n, r.tp, r.fp, r.fn) == (len(rows), tp, fp, fn)
        assert close(r.auc, auc(rows)) and close(r.accuracy, share(tn + tp, len(rows)))


@pytest.mark.parametrize("page", [1, 2, 10_000])
def test_pages_of_sorted_flows(spark, data_dir, log, page):
    rows = log["random_forest", "v1"]
    order = lambda r: (r[3] is None, -(r[3] or 0), r[2] < 0.5, -r[2], r[0])
    last = max(1, math.ceil(len(rows) / 50))
    start = (min(page, last) - 1) * 50
    expected = [(start + k + 1, r[0], r[3]) for k, r in enumerate(sorted(rows, key=order)[start:start + 50])]
    got = scores.sort_and_page(spark, data_dir, page=page, size=50).orderBy("position").collect()
    assert [(r.position, r.flow_id, r.flow_duration) for r in got] == expected


def test_exported_predictions(spark, data_dir, log, tmp_path):
    out = str(tmp_path / "predictions")
    got = defaultdict(list)
    for r in scores.export_predictions(spark, data_dir, out).collect():
        got[r.model_name, r.model_version].append((r.row, r.flow_id, r.predicted))
    files = spark.read.option("header", True).csv(out)
    assert files.count() == sum(map(len, log.values()))
    assert {"row", "predicted", "proba_malicious", "true"} <= set(files.columns)
    for key, rows in log.items():
        ids = sorted(r[0] for r in rows)
        assert [(row, flow) for row, flow, _ in sorted(got[key])] == list(enumerate(ids))
        assert sum(p == "Malicious" for *_, p in got[key]) == sum(r[2] >= 0.5 for r in rows)


def test_histograms_of_parts_add_up(spark):
    rows = spark.range(3000).select((F.col("id") % 3).alias("model"), (F.xxhash64("id") % 7 == 0).cast("int").alias("y"),
                                    (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(50)) / 49).alias("p"))
    parts = [E.saved_histogram(rows.filter(F.col("p") * 49 % 2 < 1), ["model"]), E.saved_histogram(rows.filter(F.col("p") * 49 % 2 >= 1), ["model"])]
    parts.append(E.saved_histogram(rows.filter("p > 0.9"), ["model"]))
    twice = rows.unionByName(rows.filter("p > 0.9"))
    merged = E.merge_histograms(parts, ["model"])
    assert sorted(E.histogram_metrics(merged, ["model"]).collect()) == sorted(E.metrics(twice, ["model"]).collect())


def test_no_rows_have_no_metrics(spark):
    none = spark.createDataFrame([], "model string, y int, p double")
    assert E.metrics(none, ["model"]).count() == 0 and E.roc_points(none, ["model"]).count() == 0
    r = E.metrics(none).first()
    assert (r.n, r.tp, r.accuracy, r.auc) == (0, 0, 0.0, None)


def test_metrics_read_the_scored_rows_once(spark, data_dir):
    plan = scores.evaluate_model_scores(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan  # only the saved histogram is left to read
