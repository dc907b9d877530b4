"""How many files the jobs write that keep a folder for each experiment or upload."""

import json
import os
from datetime import datetime

import pytest

from flowsieve.plans import runs
from flowsieve.schema import FEATURE_HEADERS, FEATURES


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """Made-up run records, flows and uploads."""
    folder, day = str(tmp_path_factory.mktemp("tables")), datetime(2024, 5, 1)
    records = [(e * 10 + m, e, f"{m}_metrics.json", day, json.dumps({"name": f"model{m}", "best_params": {}, "fit_seconds": 60.0}))
               for e in range(9) for m in range(7)]
    spark.createDataFrame(records, "run_id long, experiment_id long, file_name string, written_at timestamp, body string"
                          ).write.parquet(f"{folder}/training_runs.parquet")
    spark.range(40).selectExpr("id as flow_id", "if(id % 2 = 0, 'BENIGN', 'Bot') as label", *[f"double(id % 5) as {f}" for f in FEATURES]
                               ).write.parquet(f"{folder}/flow_records.parquet")
    lines = [(u, f"{u}.csv", None, day, n, ",".join(FEATURE_HEADERS if n == 0 else ["1"] * len(FEATURES)))
             for u in range(5) for n in range(60)]
    spark.createDataFrame(lines, "upload_id long, file_name string, model_name string, received_at timestamp, line_no long, line string"
                          ).write.parquet(f"{folder}/upload_lines.parquet")
    return folder


@pytest.mark.parametrize("job, key, count", [(runs.model_leaderboard, "experiment_id", 9)])
def test_one_file_for_each_folder(spark, tables, tmp_path, job, key, count):
    # Small results would otherwise be gathered in one task.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = str(tmp_path / "out")
        rows = job(spark, tables, out_dir=out)
        files = [folder for folder, _, names in os.walk(out) for name in names if name.endswith(".parquet")]
        assert len(files) == len(set(files)) == rows.select(key).distinct().count() == count
        assert spark.read.parquet(out).count() == rows.count()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
