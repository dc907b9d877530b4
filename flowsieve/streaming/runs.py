"""Keep each experiment's leaderboard current as run records are written.

A streaming aggregation keeps, per (experiment_id, name), the record with
the latest written_at (then the larger run_id) in Spark's state store, so
records may arrive in any order and a retrained model's row is replaced.
Every trigger writes the whole (small) leaderboard under its batch id;
invalid bodies go to a quarantine file sink.  Both queries checkpoint, so a
restart continues with the same state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.sources.runs import latest_per_model, parse_runs

BOARD_COLUMNS = ("experiment_id", "name", "f1_pct", "auc", "fit_minutes")


def _write_board(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    board = batch.select("experiment_id", "name", F.bround(F.col("f1") * 100.0, 2).alias("f1_pct"),
                         F.bround("auc", 4).alias("auc"),
                         F.bround(F.col("fit_seconds") / 60.0, 1).alias("fit_minutes"))
    board.write.mode("overwrite").parquet(os.path.join(out_dir, "board", f"batch_id={batch_id}"))


def run_leaderboard_stream(spark: SparkSession, source: str, out_dir: str, files_per_trigger: int = 1) -> None:
    """Process all run-record files now in ``source`` and stop; a later call resumes."""
    schema = spark.read.parquet(source).schema
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
                   .parquet(source))
    valid, bad = parse_runs(stream)
    latest = latest_per_model(valid)
    board = (latest.writeStream.outputMode("complete")
                   .foreachBatch(lambda df, bid: _write_board(df, bid, out_dir))
                   .option("checkpointLocation", os.path.join(out_dir, "_checkpoint_board"))
                   .trigger(availableNow=True).start())
    quarantine = (bad.writeStream.format("parquet").option("path", os.path.join(out_dir, "quarantine"))
                     .option("checkpointLocation", os.path.join(out_dir, "_checkpoint_quarantine"))
                     .trigger(availableNow=True).start())
    board.awaitTermination()
    quarantine.awaitTermination()


def current_leaderboard(spark: SparkSession, out_dir: str) -> DataFrame:
    """The leaderboard as of the newest completed trigger."""
    boards = spark.read.parquet(os.path.join(out_dir, "board"))
    newest = boards.agg(F.max("batch_id").alias("batch_id"))
    return boards.join(newest, "batch_id").select(*BOARD_COLUMNS)
