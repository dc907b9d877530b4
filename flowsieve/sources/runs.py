"""Training-run metrics records: parse, validate and merge.

Each record is an indented JSON object written by a training job.  Bodies
that are not a valid JSON object (for example truncated writes) are set
aside.  ``best_params`` values keep their JSON text: strings without
quotes, numbers as written, lists and objects in compact form, null as
``'null'``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BODY_SCHEMA = (
    "name string, best_cv_score double, fit_seconds double, n_train_used long, n_test long, "
    "saved_at string, test_metrics struct<accuracy double, precision double, recall double, "
    "f1 double, auc double, tpr double, fpr double, "
    "confusion_matrix struct<tn long, fp long, fn long, tp long>>"
)

RUN_COLUMNS = ("run_id", "experiment_id", "written_at", "name", "best_params", "best_cv_score",
               "fit_seconds", "n_train_used", "n_test", "saved_at", "accuracy", "precision", "recall",
               "f1", "auc", "tpr", "fpr", "tn", "fp", "fn", "tp")


def is_json_object(body: Column) -> Column:
    """True when the whole text is one JSON object.

    The parser stops after the first value; as the only element of an array, nothing may follow it.
    """
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.json_object_keys(body).isNotNull() & F.coalesce(alone, F.lit(False))


def _param_text(body: Column) -> Column:
    """best_params as map<string,string> of each value's JSON text."""
    params = F.from_json(F.get_json_object(body, "$.best_params"), "map<string,string>")

    def value_text(k: Column, v: Column) -> Column:
        # Numbers keep the text they were written with (Spark would
        # re-format 1e-07 as 1.0E-7); lists and objects get ", " separators.
        pattern = F.concat(F.lit('"\\Q'), k, F.lit('\\E":\\s*(-?[0-9][0-9.eE+-]*)\\s*[,}\\n]'))
        raw_number = F.call_function("regexp_extract", body, pattern, F.lit(1))
        return (F.when(v.isNull(), F.lit("null"))
                 .when(v.startswith("[") | v.startswith("{"),
                       F.regexp_replace(F.regexp_replace(v, ",", ", "), '":', '": '))
                 .when(raw_number != "", raw_number)
                 .otherwise(v))

    return F.transform_values(params, value_text)


def parse_runs(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid records as flat typed rows, quarantined raw rows with a reason)."""
    checked = raw.withColumn("_valid", is_json_object(F.col("body")))
    quarantine = (checked.filter(~F.col("_valid"))
                         .select("run_id", "experiment_id", "file_name", "written_at", "body",
                                 F.lit("invalid_json").alias("reason")))
    j = F.from_json(F.col("body"), BODY_SCHEMA)
    valid = (checked.filter(F.col("_valid"))
                    .select("run_id", "experiment_id", "written_at", "file_name",
                            j.alias("_j"), _param_text(F.col("body")).alias("best_params")))
    m = "_j.test_metrics"
    flat = valid.select(
        "run_id", "experiment_id", "written_at", "file_name", F.col("_j.name").alias("name"), "best_params",
        F.col("_j.best_cv_score").alias("best_cv_score"), F.col("_j.fit_seconds").alias("fit_seconds"),
        F.col("_j.n_train_used").alias("n_train_used"), F.col("_j.n_test").alias("n_test"),
        F.to_date(F.col("_j.saved_at"), "yyyy-MM-dd").alias("saved_at"),
        *[F.col(f"{m}.{c}").alias(c) for c in ("accuracy", "precision", "recall", "f1", "auc", "tpr", "fpr")],
        *[F.col(f"{m}.confusion_matrix.{c}").alias(c) for c in ("tn", "fp", "fn", "tp")])
    return flat, quarantine


def merge_runs(table: DataFrame | None, records: DataFrame) -> DataFrame:
    """Upsert parsed records into a runs table keyed by (experiment_id, name).

    The result is the latest record per key over both inputs, so merging
    in any order or batch split, with repeats, gives the same table.
    """
    if table is None:
        return latest_per_model(records)
    return latest_per_model(table.unionByName(records.select(*table.columns)))


def latest_per_model(runs: DataFrame) -> DataFrame:
    """One row per (experiment_id, name): the latest written_at, then the larger run_id.

    An aggregate (``max_by``), so merging records in any order or in several
    batches, with repeats, gives the same table.
    """
    others = [c for c in runs.columns if c not in ("experiment_id", "name")]
    latest = (runs.groupBy("experiment_id", "name")
                  .agg(F.max_by(F.struct(*others), F.struct("written_at", "run_id")).alias("_r")))
    return latest.select("experiment_id", "name", "_r.*")


def read_run_files(spark, folder: str) -> DataFrame:
    """Every ``*_metrics.json`` file of a folder as a raw run-record row.

    run_id is a hash of the file path, experiment_id null, written_at the
    file's modification time; parse with ``parse_runs``.
    """
    raw = (spark.read.option("wholetext", True).option("pathGlobFilter", "*_metrics.json").text(folder)
                .select(F.col("value").alias("body"), F.col("_metadata.file_path").alias("_path"),
                        F.col("_metadata.file_name").alias("file_name"),
                        F.col("_metadata.file_modification_time").alias("written_at")))
    return raw.select(F.xxhash64("_path").alias("run_id"), F.lit(None).cast("long").alias("experiment_id"),
                      "file_name", "written_at", "body")
