"""Score uploaded CSV lines continuously.

Lines of an upload may arrive in any order, repeated, and hours late.  A line can be read
once the upload's header is known, so the stream keeps, per upload, the header and the lines
that came before it.  Every line leaves that state once, beside its header; no batch reads
the lines of earlier ones.

Each micro-batch scores the lines that left the state and writes, below the job's output
folder, their scores and each upload's counts.  Files are keyed by batch id and overwrite
only that batch's own, so a replayed batch (after a failure or a restart from the
checkpoint) adds no duplicates.  Counts of batches add up to those of an upload.  One
unparsable line makes an upload invalid: its rows of earlier batches no longer count.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from flowsieve.functions.columns import half_even, is_flagged
from flowsieve.operators.naive_bayes import NaiveBayesModel
from flowsieve.sources.uploads import UPLOAD_META, parse_uploads

SCORED_COLUMNS = ("upload_id", "row", "model_name", "predicted", "p", "true")
#: The lines of an upload are dealt to so many keys of the state, each with the header.
UPLOAD_PARTS = 8
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
#: The store that keeps state on disk, which keyed state of several variables needs.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _header_keeper(columns: dict[str, str]):
    """The stateful part: holds lines, with these columns and types, back until their header comes.

    The class is made in a function, so that executors get it by value.
    """
    import pandas as pd
    from pyspark.sql.streaming import StatefulProcessor

    class HeaderKeeper(StatefulProcessor):
        def init(self, handle) -> None:
            self.header = handle.getValueState("header", "line string")
            self.waiting = handle.getListState("waiting", ", ".join(f"{name} {kind}" for name, kind in columns.items()))

        def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
            for lines in rows:
                heads = lines[lines["line_no"] == 0]
                if len(heads) and not self.header.exists():
                    self.header.update((heads["line"].iloc[0] or "",))
                    held = list(self.waiting.get())
                    self.waiting.clear()
                    if held:
                        lines = pd.concat([lines, pd.DataFrame(held, columns=list(columns))])
                if self.header.exists():
                    yield lines.assign(header=self.header.get()[0])
                else:
                    self.waiting.appendList(list(lines[list(columns)].itertuples(index=False, name=None)))

        def close(self) -> None:
            pass

    return HeaderKeeper()


def lines_with_headers(lines: DataFrame) -> DataFrame:
    """A stream of upload lines, each once and with its upload's ``header``, as soon as that is known."""
    once = (lines.filter("upload_id is not null and line_no is not null").dropDuplicates(["upload_id", "line_no"])
                 .select("upload_id", "file_name", "model_name", F.unix_micros("received_at").cast("string").alias("received_at"),
                         "line_no", "line"))
    every = F.sequence(F.lit(0), F.lit(UPLOAD_PARTS - 1))
    own = F.array(F.pmod("line_no", F.lit(UPLOAD_PARTS)).cast("int"))
    dealt = once.withColumn("part", F.explode(F.when(F.col("line_no") == 0, every).otherwise(own)))
    schema = StructType([*dealt.schema, StructField("header", StringType())])
    known = dealt.groupBy("upload_id", "part").transformWithStateInPandas(
        _header_keeper(dict(dealt.dtypes)), outputStructType=schema, outputMode="Append", timeMode="None")
    return known.filter("line_no > 0 or part = 0").drop("part").withColumn(
        "received_at", F.timestamp_micros(F.col("received_at").cast("long")))


def process_batch(batch: DataFrame, batch_id: int, model: NaiveBayesModel, out_dir: str) -> None:
    """Score lines that come with their headers, and write scores and counts under the batch id."""
    from flowsieve.plans.uploads import score_rows

    def write(table: DataFrame, name: str) -> None:
        table.write.mode("overwrite").parquet(os.path.join(out_dir, name, f"batch_id={batch_id}"))

    batch = batch.persist()
    heads = batch.select(*UPLOAD_META, F.lit(0).cast("long").alias("line_no"), F.col("header").alias("line"))
    rows, status = parse_uploads(heads.dropDuplicates(["upload_id"]).unionByName(batch.filter("line_no > 0").drop("header")))
    status = status.persist()
    write(status, "status")
    ok = status.filter(F.col("status") == "ok").select("upload_id")
    scored = score_rows(rows.drop("_bad").join(ok, "upload_id"), model).select(*SCORED_COLUMNS, "received_at").persist()
    write(scored.drop("received_at"), "scored")
    write(scored.groupBy("upload_id").agg(
        F.first("received_at").alias("received_at"), F.count(F.lit(1)).alias("n_rows"),
        F.sum(is_flagged("p").cast("long")).alias("malicious")), "summary")
    for table in (scored, status, batch):
        table.unpersist()


def run_upload_stream(spark: SparkSession, source: str, model: NaiveBayesModel, out_dir: str,
                      files_per_trigger: int = 1) -> None:
    """Process every line file now in ``source`` (``availableNow``) and stop.

    Calling it again later resumes from the checkpoint in ``out_dir`` and
    processes only files that arrived since.
    """
    schema = spark.read.parquet(source).schema
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
                   .parquet(source))
    writer = (lines_with_headers(stream).writeStream
              .foreachBatch(lambda df, bid: process_batch(df, bid, model, out_dir))
              .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
              .trigger(availableNow=True))
    # A query copies the settings of its session when it starts.
    before = spark.conf.get(STATE_STORE_CONF, None)
    spark.conf.set(STATE_STORE_CONF, STATE_STORE)
    try:
        query = writer.start()
    finally:
        spark.conf.unset(STATE_STORE_CONF) if before is None else spark.conf.set(STATE_STORE_CONF, before)
    query.awaitTermination()


def current_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """Validation of every upload whose header has come, over all its lines so far."""
    parts = spark.read.parquet(os.path.join(out_dir, "status"))
    whole = parts.groupBy("upload_id").agg(
        F.first("file_name", ignorenulls=True).alias("file_name"), F.sum("n_rows").alias("n_rows"),
        F.first("has_label").alias("has_label"), F.first("missing").alias("missing"),
        F.max((F.col("status") == "unparsable").cast("int")).alias("_bad"))
    status = (F.when(F.col("n_rows") == 0, "empty").when(F.size("missing") > 0, "missing_features")
               .when(F.col("_bad") == 1, "unparsable").otherwise("ok"))
    return whole.withColumn("status", status).drop("_bad")


def _valid(spark: SparkSession, out_dir: str) -> DataFrame:
    return current_status(spark, out_dir).filter(F.col("status") == "ok").select("upload_id")


def current_scored_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Scored rows of every currently valid upload."""
    scored = spark.read.parquet(os.path.join(out_dir, "scored"))
    return scored.join(_valid(spark, out_dir), "upload_id").select(*SCORED_COLUMNS)


def current_summaries(spark: SparkSession, out_dir: str) -> DataFrame:
    """Prediction summary of every currently valid upload."""
    summary = (spark.read.parquet(os.path.join(out_dir, "summary")).groupBy("upload_id")
                    .agg(F.first("received_at").alias("received_at"), F.sum("n_rows").alias("n_rows"),
                         F.sum("malicious").alias("malicious")).join(_valid(spark, out_dir), "upload_id"))
    share = F.coalesce(half_even(F.col("malicious") * 100.0 / F.col("n_rows"), 2), F.lit(0.0))
    return summary.select("upload_id", "received_at", "n_rows", (F.col("n_rows") - F.col("malicious")).alias("benign"),
                          "malicious", share.alias("malicious_pct"))
