"""Publishing jobs over training-run records: leaderboard, gate, ensemble check, winner."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsieve.session import run_dir, written
from flowsieve.sources.runs import RUN_COLUMNS, latest_per_model, merge_runs, parse_runs
from flowsieve.sources.tables import read_table

ENSEMBLE = "ensemble_rf_mlp"
ACCURACY_TARGET = 0.90
FPR_TARGET = 0.05


def _parsed(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    valid, bad = parse_runs(read_table(spark, data_dir, "training_runs"))
    bad.write.parquet(quarantine_dir or run_dir(spark, "run-quarantine"))
    return valid


def scan_run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid run record as one flat typed row; invalid bodies are quarantined."""
    return _parsed(spark, data_dir).select(*RUN_COLUMNS)


def latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records merged by (experiment_id, name), the latest written one winning."""
    return latest_per_model(_parsed(spark, data_dir))


def upsert_runs_table(spark: SparkSession, records: DataFrame, table_dir: str) -> DataFrame:
    """Merge parsed records into a versioned runs table under ``table_dir``.

    Versions live in ``version=<n>`` folders; the newest is read, merged
    with ``records`` (latest written record per experiment and model wins)
    and written as the next version, so nothing is ever overwritten and a
    reader always sees a complete version.
    """
    versions = []
    try:
        # Partition discovery lists the committed versions on any file system.
        versions = sorted(r[0] for r in spark.read.parquet(table_dir).select("version").distinct().collect())
    except AnalysisException:
        pass
    current = (spark.read.parquet(os.path.join(table_dir, f"version={versions[-1]}")) if versions else None)
    merged = merge_runs(current, records.select(*RUN_COLUMNS, "file_name"))
    target = os.path.join(table_dir, f"version={(versions[-1] + 1) if versions else 0}")
    merged.write.parquet(target)
    return spark.read.parquet(target)


def latest_run_records(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """The runs table keyed by experiment and model, upserted into ``table_dir``."""
    valid = _parsed(spark, data_dir)
    table = upsert_runs_table(spark, valid, table_dir or run_dir(spark, "runs"))
    return table.select(*RUN_COLUMNS)


def leaderboard(latest: DataFrame) -> DataFrame:
    """Test rates as percentages (2 dp), AUC (4 dp), cells and fit minutes (1 dp)."""
    pct = [F.bround(F.col(c) * 100.0, 2).alias(f"{c}_pct")
           for c in ("accuracy", "precision", "recall", "f1", "tpr", "fpr")]
    return latest.select("experiment_id", "name", *pct, F.bround("auc", 4).alias("auc"),
                         "tn", "fp", "fn", "tp", F.bround(F.col("fit_seconds") / 60.0, 1).alias("fit_minutes"))


def gate(latest: DataFrame) -> DataFrame:
    """PASS when accuracy > 0.90 and fpr < 0.05, PARTIAL when one holds, else FAIL."""
    acc_ok = F.coalesce(F.col("accuracy") > ACCURACY_TARGET, F.lit(False))
    fpr_ok = F.coalesce(F.col("fpr") < FPR_TARGET, F.lit(False))
    verdict = (F.when(acc_ok & fpr_ok, "PASS").when(acc_ok | fpr_ok, "PARTIAL").otherwise("FAIL"))
    return latest.select("experiment_id", "name", acc_ok.alias("accuracy_ok"), fpr_ok.alias("fpr_ok"),
                         verdict.alias("verdict"))


def ensemble_check(latest: DataFrame) -> DataFrame:
    """Ensemble F1 against the best single model's, per experiment with both."""
    is_ens = F.col("name") == ENSEMBLE
    g = latest.groupBy("experiment_id").agg(
        F.max(F.when(is_ens, F.col("f1"))).alias("ensemble_f1"),
        F.max(F.when(~is_ens, F.col("f1"))).alias("best_single_f1"),
        F.max(is_ens.cast("int")).alias("_has_ens"),
        F.max((~is_ens).cast("int")).alias("_has_single"))
    return (g.filter((F.col("_has_ens") == 1) & (F.col("_has_single") == 1))
             .select("experiment_id", "ensemble_f1", "best_single_f1",
                     (F.col("ensemble_f1") >= F.col("best_single_f1")).alias("beats")))


def winners(latest: DataFrame) -> DataFrame:
    """Per experiment: highest F1, then AUC (null as 0), then smallest file name.

    Without a saved date, the training date is the UTC day the record was written.
    """
    tz = latest.sparkSession.conf.get("spark.sql.session.timeZone", "UTC")
    w = Window.partitionBy("experiment_id").orderBy(
        F.desc_nulls_last("f1"), F.desc(F.coalesce(F.col("auc"), F.lit(0.0))), F.asc("file_name"))
    top = latest.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    return top.select("experiment_id", F.col("name").alias("winner"), "f1", "auc",
                      F.concat(F.col("name"), F.lit("-v1")).alias("version"),
                      F.coalesce(F.col("saved_at"), F.to_date(F.to_utc_timestamp("written_at", tz)))
                      .alias("trained_at"))


def model_leaderboard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Results table of each experiment, written partitioned by experiment."""
    board = written(leaderboard(latest_runs(spark, data_dir)), "results")
    # One file for each experiment, whatever the number of tasks.
    board.repartition(spark.sparkContext.defaultParallelism, "experiment_id").write.partitionBy("experiment_id").parquet(out_dir or run_dir(spark, "leaderboard"))
    return board


def acceptance_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """PASS / PARTIAL / FAIL of every model of every experiment."""
    return gate(latest_runs(spark, data_dir))


def ensemble_vs_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each experiment's soft-voting ensemble matches or beats its best single model."""
    return ensemble_check(latest_runs(spark, data_dir))


def pick_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each experiment's winning model with its version tag and training date."""
    return winners(latest_runs(spark, data_dir))


def publish_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse, merge, rank, gate and publish: one summary row per experiment.

    Writes the quarantine, leaderboard, gate, winners' model metadata and a
    report of experiments without any valid record under ``out_dir``.
    """
    out_dir = out_dir or run_dir(spark, "publish")
    raw = read_table(spark, data_dir, "training_runs")
    valid, bad = parse_runs(raw)
    bad.write.parquet(os.path.join(out_dir, "quarantine"))
    latest = latest_per_model(valid).cache()
    leaderboard(latest).write.parquet(os.path.join(out_dir, "leaderboard"))
    verdicts = gate(latest)
    verdicts.write.parquet(os.path.join(out_dir, "gate"))
    win = winners(latest)
    win.write.json(os.path.join(out_dir, "published_models"))
    (raw.select("experiment_id").distinct().join(valid.select("experiment_id").distinct(), "experiment_id",
                                                  "left_anti")
        .withColumn("status", F.lit("no_valid_record"))
        .write.parquet(os.path.join(out_dir, "failed_experiments")))
    counts = verdicts.groupBy("experiment_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_models"),
        F.sum((F.col("verdict") == "PASS").cast("int")).cast("int").alias("n_pass"),
        F.sum((F.col("verdict") == "PARTIAL").cast("int")).cast("int").alias("n_partial"),
        F.sum((F.col("verdict") == "FAIL").cast("int")).cast("int").alias("n_fail"))
    ens = ensemble_check(latest).select("experiment_id", F.col("beats").alias("ensemble_beats"))
    return (counts.join(ens, "experiment_id", "left").join(win.select("experiment_id", "winner", "version"),
                                                           "experiment_id", "left")
                  .select("experiment_id", "n_models", "n_pass", "n_partial", "n_fail", "ensemble_beats",
                          "winner", "version"))
