"""Odd input that reaches the parsers, writers and scorers: padded labels, short lines, unusual numbers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsieve.operators import evaluation as E
from flowsieve.operators.external import score_with_object
from flowsieve.schema import FEATURES
from flowsieve.sources.csv import assign_row_ids
from flowsieve.sources.files import headed_csv
from flowsieve.sources.runs import is_json_object
from flowsieve.sources.tables import stage_flows


def test_labels_survive_a_write_and_a_read(spark, tmp_path):
    labels = [" BENIGN", "DDoS ", "BENIGN"]
    headed_csv(spark.createDataFrame([(x,) for x in labels], "label string").write).csv(str(tmp_path / "out"))
    back = spark.read.option("header", True).csv(str(tmp_path / "out"))
    assert sorted(r.label for r in back.collect()) == sorted(labels)


def _upload(upload_id, lines):
    return [(upload_id, f"{upload_id}.csv", None, None, n, line) for n, line in enumerate(lines)]


UPLOAD_TYPE = "upload_id long, file_name string, model_name string, received_at timestamp, line_no long, line string"


def test_text_after_a_json_object_is_invalid(spark):
    bodies = {'{"a": 1}': True, '{"a": 1} x': False, '{"a": 1}, {"b": 2}': False, "[1]": False, '{"a": ': False, ' {"a": [1]}\n': True}
    got = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", is_json_object(F.col("body"))).collect()
    assert {r[0]: r[1] for r in got} == bodies


def test_auc_of_scores_near_zero(spark):
    random = np.random.default_rng(5)
    y = random.integers(0, 2, 3000)
    p = 10.0 ** (-30 + 2 * y + random.normal(0, 1, 3000))
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, p)], "y int, p double")
    exact = (p[y == 1][:, None] > p[y == 0][None, :]).mean()
    assert math.isclose(E.histogram_auc(df, []).first().auc_approx, exact, abs_tol=0.002)


def test_auc_of_scores_within_one_bin(spark):
    rows = [(k % 2, 0.5 + 1e-9 * k) for k in range(100)]
    df = spark.createDataFrame([("m", *r) for r in rows], "m string, y int, p double")
    exact = sum(b > a for i, a in rows if not i for j, b in rows if j) / 2500
    row = E.histogram_auc(df, ["m"]).first()
    assert row.n == 100 and math.isclose(row.auc_approx, exact)


class _Scorer:
    """Made up for the test: a scorer whose feature names are a NumPy array."""

    classes_ = np.array([0, 1])
    feature_names_in_ = np.array(["flow_duration"], dtype=object)

    def predict_proba(self, frame):
        p = (frame["flow_duration"] > 1).to_numpy(float)
        return np.stack([1 - p, p], 1)


def test_scoring_takes_array_names_and_flows_without_labels(spark):
    flows = spark.createDataFrame([(1, 0.0), (2, 5.0)], "flow_id long, flow_duration double")
    assert {r.flow_id: r.p for r in score_with_object(flows, _Scorer()).collect()} == {1: 0.0, 2: 1.0}
    wide = flows.select("flow_id", *[F.lit(1.0).alias(f) for f in FEATURES])
    assert [r.y for r in stage_flows(wide).collect()] == [None, None]


def test_files_of_one_name_in_two_folders_keep_their_own_ids(spark):
    scan = spark.createDataFrame([("day.csv", f"{folder}/day.csv", 0, m, m) for folder, m in (("a", 0), ("a", 1), ("b", 10))],
                                 "source_file string, _file string, _start long, _m long, value long")
    assert sorted((r.row_id, r.line_no) for r in assign_row_ids(scan).collect()) == [(0, 1), (1, 2), (2, 1)]
