"""Raw capture files, made up here: column order, damaged lines, numbering and scoring."""

import os

import pytest
from pyspark.sql import functions as F

from flowsieve.plans import captures
from flowsieve.schema import FEATURE_HEADERS


def _write(spark, folder, files):
    rows = [(k, path, n, line) for k, (path, lines) in enumerate(files.items()) for n, line in enumerate(lines)]
    spark.createDataFrame(rows, "file_id long, path string, line_no long, line string").write.parquet(
        os.path.join(folder, "capture_lines.parquet"))


def test_ingest_cleans_numbers_and_sets_lines_aside(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(captures, "CHUNK_LINES", 2)
    values = [str(k) for k in range(78)]
    header = [*FEATURE_HEADERS, "Label"]
    files = {
        "b.csv": [",".join(header), ",".join([*values, "BENIGN"]) + "\r", "", ",".join(header), ",".join([*values, "x", "y"]),
                  ",".join(["NaN", "inf", "12d", *values[3:], "x"]), ",".join(["NaN", "inf", "", *values[3:], " BENIGN"]), "5"],
        "a.csv": [" Label\t," + ",".join(reversed(header[1:-1])) + "\r", "DDoS," + ",".join(reversed(values[1:]))],
    }
    _write(spark, str(tmp_path), files)
    out = str(tmp_path / "out")
    got = {r.row_id: r for r in captures.ingest_capture_files(spark, str(tmp_path), out).collect()}
    assert {k: (r.path, r.line_no, r.label_raw, r.y) for k, r in got.items()} == {
        0: ("a.csv", 1, "DDoS", 1), 1: ("b.csv", 1, "BENIGN", 0), 2: ("b.csv", 6, " BENIGN", 1), 3: ("b.csv", 7, None, 1)}
    whole = [float(v) for v in values]
    assert [got[k].features for k in range(4)] == [whole, whole, [0.0, 0.0, 0.0, *whole[3:]], [5.0] + [0.0] * 77]
    assert sorted(r.line_no for r in spark.read.parquet(f"{out}/quarantine").collect()) == [3, 4, 5]


def test_a_feature_that_no_file_has_is_an_error(spark, tmp_path):
    _write(spark, str(tmp_path), {"a.csv": [",".join(FEATURE_HEADERS[1:]), "1"]})
    with pytest.raises(ValueError, match="Destination Port"):
        captures.ingest_capture_files(spark, str(tmp_path))


def test_scores_of_capture_files(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    scored = captures.score_capture_files(spark, data_dir)
    assert scored.count() > 0 and scored.filter(~F.col("p").between(0, 1)).count() == 0
    assert scored.select("file_id", "line_no").distinct().count() == scored.count()
