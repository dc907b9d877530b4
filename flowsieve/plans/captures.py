"""Jobs over folders of raw capture files, stored one row per line: ingest and score them.

Line 0 of a file is its header.  Columns are found by name, so files may order
them differently.  A line with more cells than its header, or with a feature
cell that is no number, is set aside; blank lines are skipped.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsieve.functions.columns import clean_value, predicted_label, truth
from flowsieve.operators.naive_bayes import NaiveBayesModel, fit_naive_bayes
from flowsieve.operators.summaries import rows_per_source
from flowsieve.schema import FEATURE_HEADERS, FEATURES, LABEL_HEADER, validate_features
from flowsieve.session import run_dir
from flowsieve.sources.tables import flow_records, read_table, stage_flows
from flowsieve.sources.uploads import header_layouts, is_unparsable, parse_number, trimmed

#: Lines that are numbered together when rows get their positions.
CHUNK_LINES = 10_000


def capture_headers(lines: DataFrame) -> DataFrame:
    """Per file: ``columns`` (header name to 0-based position) and ``width`` (cells of the header)."""
    layouts = header_layouts(lines.withColumnRenamed("file_id", "upload_id")).withColumnRenamed("upload_id", "file_id")
    widths = lines.filter("line_no = 0").select("file_id", F.size(F.split("line", ",", -1)).alias("width"))
    return layouts.join(widths, "file_id")


def parse_captures(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Every data line that is not blank: file_id, path, line_no, line, ``label_raw``, ``features``
    (parsed doubles in canonical order), ``missing`` (headers that the file lacks) and ``readable``."""
    text = F.regexp_replace("line", r"\r$", "")
    data = (lines.filter((F.col("line_no") > 0) & (trimmed(F.col("line")) != ""))
                 .select("file_id", "path", "line_no", "line", F.split(text, ",", -1).alias("_cells"))
                 .join(headers, "file_id", "left"))

    def cell(header: str) -> Column:
        return F.try_element_at(F.col("_cells"), F.element_at(F.col("columns"), F.lit(header)) + 1)

    names = F.coalesce(F.map_keys("columns"), F.array().cast("array<string>"))
    expected = F.array(*[F.lit(h) for h in FEATURE_HEADERS])
    raw = data.select("file_id", "path", "line_no", "line", cell(LABEL_HEADER).alias("_label"),
                      F.array(*[cell(h) for h in FEATURE_HEADERS]).alias("_raw"),
                      F.filter(expected, lambda h: ~F.array_contains(names, h)).alias("missing"),
                      (F.size("_cells") <= F.coalesce("width", F.lit(0))).alias("_fits"))
    return raw.select("file_id", "path", "line_no", "line", F.when(F.col("_label") != "", F.col("_label")).alias("label_raw"),
                      F.transform("_raw", parse_number).alias("features"), "missing",
                      (F.col("_fits") & ~F.exists("_raw", is_unparsable)).alias("readable"))


def _parsed(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """(headers, parsed lines), written once; unreadable lines also go to a quarantine table."""
    lines = read_table(spark, data_dir, "capture_lines").dropDuplicates(["file_id", "line_no"])
    headers = capture_headers(lines)
    parse_captures(lines, headers).write.parquet(os.path.join(out_dir, "parsed"))
    parsed = spark.read.parquet(os.path.join(out_dir, "parsed"))
    parsed.filter("not readable").select("file_id", "path", "line_no", "line").write.parquet(os.path.join(out_dir, "quarantine"))
    return headers, parsed.filter("readable")


def ingest_capture_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One clean, labelled and numbered flow table from all capture files.

    ``row_id`` counts rows by path and line.  A feature that some files lack is
    0 there; one that all lack is an error.  Below ``out_dir`` are the flows, the
    lines set aside and the number of rows per file.
    """
    out_dir = out_dir or run_dir(spark, "captures")
    headers, rows = _parsed(spark, data_dir, out_dir)
    known = headers.select(F.explode(F.map_keys("columns")).alias("name")).filter(F.col("name").isin(*FEATURE_HEADERS))
    validate_features([r.name for r in known.distinct().collect()], FEATURE_HEADERS)  # 78 names at most

    # Chunks of lines are counted first, so no file is numbered by one task.
    rows = rows.withColumn("_chunk", F.floor(F.col("line_no") / CHUNK_LINES))
    before = Window.orderBy("path", "file_id", "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy("path", "file_id", "_chunk").agg(F.count(F.lit(1)).alias("_n")).select(
        "file_id", "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("file_id", "_chunk").orderBy("line_no"))
    flows = rows.withColumn("_place", place).join(chunks, ["file_id", "_chunk"]).select(
        (F.col("_before") + F.col("_place") - 1).alias("row_id"), "file_id", "path", "line_no", "label_raw",
        truth("label_raw").alias("y"), F.transform("features", lambda x: clean_value(x).cast("float")).alias("features"))
    flows.write.parquet(os.path.join(out_dir, "flows"))
    flows = spark.read.parquet(os.path.join(out_dir, "flows"))
    rows_per_source(flows.select(F.col("path").alias("source_file"))).write.parquet(os.path.join(out_dir, "rows-per-file"))
    return flows


def score_capture_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every flow of new capture files scored with a saved naive Bayes model, labels ignored.

    Files that lack a feature are rejected whole.  Below ``out_dir`` are the model, the
    rejected files with what they lack, the lines set aside and the predictions per file.
    """
    out_dir = out_dir or run_dir(spark, "scored-captures")
    fit_naive_bayes(stage_flows(flow_records(spark, data_dir)), FEATURES).save(os.path.join(out_dir, "model"))
    model = NaiveBayesModel.load(os.path.join(out_dir, "model"))
    _, rows = _parsed(spark, data_dir, out_dir)
    (rows.filter(F.size("missing") > 0).select("file_id", "path", "missing").distinct()
         .write.parquet(os.path.join(out_dir, "rejected")))
    p = model.probability_of_array(F.transform("features", clean_value))
    scored = rows.filter(F.size("missing") == 0).select("file_id", "path", "line_no", p.alias("p"))
    checked = F.when(F.isnan("p"), F.raise_error(F.lit("the model returned NaN"))).otherwise(F.col("p"))
    scored = scored.withColumn("p", checked).withColumn("predicted", predicted_label("p"))
    (scored.repartitionByRange("file_id", "line_no").sortWithinPartitions("file_id", "line_no")
           .write.partitionBy("file_id").parquet(os.path.join(out_dir, "predictions")))
    return scored
