"""CSV scans: a written flow table reads back with the same features and labels."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from flowsieve.schema import FEATURES
from flowsieve.sources.csv import scan_flow_csv, write_flow_csv


def test_round_trip_and_reordered_columns(spark, data_root):
    flows = spark.read.parquet(os.path.join(data_root, "sf0.001", "flow_records.parquet"))
    folder = tempfile.mkdtemp(prefix="csv-")
    write_flow_csv(flows.filter("flow_id % 2 = 0"), os.path.join(folder, "a"))
    # Second file set: the same kind of rows, columns in reverse order.
    rev = flows.filter("flow_id % 2 = 1")
    from flowsieve.schema import FEATURE_HEADERS
    cols = [F.col(f).alias(h) for f, h in zip(FEATURES, FEATURE_HEADERS)][::-1]
    rev.select(F.col("label").alias("Label"), *cols).write.option("header", True).csv(os.path.join(folder, "b"))
    back = scan_flow_csv(spark, os.path.join(folder, "*"), strict=False)
    assert back.count() == flows.count()
    want = flows.select(F.sum("flow_duration").alias("d"), F.count("label").alias("l")).first()
    got = back.select(F.sum("flow_duration").alias("d"), F.count("label").alias("l")).first()
    assert got.d == pytest.approx(want.d) and got.l == want.l
    ids = sorted(r.row_id for r in back.select("row_id").collect())
    assert ids == list(range(flows.count()))
    firsts = back.filter("line_no = 1").count()
    assert firsts == back.select("source_file").distinct().count()


def test_run_files_parse(spark):
    from flowsieve.sources.runs import parse_runs, read_run_files
    folder = tempfile.mkdtemp(prefix="runs-")
    # Made-up run records: one valid, one truncated.
    with open(os.path.join(folder, "rf_metrics.json"), "w") as fh:
        fh.write('{"name": "rf", "best_params": {"n": 100}, "best_cv_score": 0.9, "fit_seconds": 60,'
                 ' "n_train_used": 10, "n_test": 5, "test_metrics": {"accuracy": 0.9, "precision": 0.9,'
                 ' "recall": 0.9, "f1": 0.9, "auc": null, "tpr": 0.9, "fpr": 0.1,'
                 ' "confusion_matrix": {"tn": 1, "fp": 0, "fn": 0, "tp": 4}}}')
    with open(os.path.join(folder, "nb_metrics.json"), "w") as fh:
        fh.write('{"name": "nb", "best_par')
    valid, bad = parse_runs(read_run_files(spark, folder))
    assert [r.name for r in valid.collect()] == ["rf"] and bad.count() == 1
