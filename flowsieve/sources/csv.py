"""Headed capture CSV files: scan one file or a whole folder.

Spark's CSV reader renames repeated headers by position and silently
misaligns files whose column order differs, so headers are read first and
files are grouped by their normalised header; each group is read with an
all-string schema under those names, cells are parsed like uploads (empty
is null, NaN and infinities kept), and the groups are appended by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from flowsieve.schema import FEATURE_HEADERS, FEATURES, LABEL_HEADER, normalize_headers, validate_features
from flowsieve.sources.files import headed_csv
from flowsieve.sources.uploads import is_unparsable, parse_number

ENCODING = "ISO-8859-1"


def file_headers(spark: SparkSession, path: str, encoding: str = ENCODING) -> dict[str, list[str]]:
    """Normalised header of every CSV file under ``path`` (one row per file reaches the driver)."""
    text = (spark.read.option("encoding", encoding).option("pathGlobFilter", "*.csv").text(path)
                 .select("value", F.col("_metadata.file_path").alias("file"),
                         F.col("_metadata.file_block_start").alias("start"),
                         F.monotonically_increasing_id().alias("_i")))
    firsts = (text.filter(F.col("start") == 0).groupBy("file")
                  .agg(F.min_by("value", "_i").alias("header")).collect())
    if not firsts:
        raise ValueError(f"no CSV files under {path}")
    return {r["file"]: normalize_headers(r["header"].split(",")) for r in firsts}


def scan_flow_csv(spark: SparkSession, path: str, encoding: str = ENCODING, strict: bool = True) -> DataFrame:
    """Flows from headed CSV files: source_file, the 78 features as double, label.

    Files are taken in file-name order; ``line_no`` is the 1-based data line
    within a file.  A missing feature, or (with ``strict``) a cell that is
    not a number, fails the scan.
    """
    headers = file_headers(spark, path, encoding)
    groups: dict[tuple[str, ...], list[str]] = {}
    for f in sorted(headers):
        groups.setdefault(tuple(headers[f]), []).append(f)
    parts = []
    for names, files in groups.items():
        validate_features(list(names), FEATURE_HEADERS)
        schema = StructType([StructField(f"_c{i}", StringType()) for i in range(len(names))])
        raw = (spark.read.option("header", True).option("encoding", encoding).schema(schema).csv(files)
                    .select("*", F.col("_metadata.file_name").alias("source_file"),
                            F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
                            F.monotonically_increasing_id().alias("_m")))
        col = {n: f"_c{i}" for i, n in reversed(list(enumerate(names)))}
        label = F.col(col[LABEL_HEADER]) if LABEL_HEADER in col else F.lit(None).cast("string")
        cells = F.array(*[F.col(col[h]) for h in FEATURE_HEADERS])
        parsed = raw.select("source_file", "_file", "_start", "_m", F.transform(cells, parse_number).alias("_x"),
                            F.exists(cells, is_unparsable).alias("_bad"), label.alias("label"))
        parts.append(parsed)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if strict and out.filter("_bad").limit(1).count():
        raise ValueError("a feature cell is not a number")
    out = assign_row_ids(out)
    return out.select("row_id", "source_file", "line_no",
                      *[F.col("_x")[i].alias(f) for i, f in enumerate(FEATURES)], "label")


def assign_row_ids(scan: DataFrame) -> DataFrame:
    """Dense 0-based ``row_id`` in input order (path, then line) and 1-based ``line_no``.

    Each file split is read in order into one partition, so a split's rows
    carry consecutive ids from ``monotonically_increasing_id``.  Counting
    rows per (file, split start) gives a small table whose running sums are
    each split's offset, overall and within its file.  Needs the scan's
    ``_file`` (full path), ``_start`` and ``_m`` columns; persist the result so
    that the ids are computed once.
    """
    chunks = scan.groupBy("_file", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_m").alias("_m0"))
    before = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    in_file = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("_file", "_start", "_m0",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
                           F.coalesce(F.sum("_n").over(in_file), F.lit(0)).alias("_foff"))
    pos = F.col("_m") - F.col("_m0")
    return (scan.join(F.broadcast(chunks), ["_file", "_start"])
                .withColumn("row_id", (F.col("_off") + pos).cast("long"))
                .withColumn("line_no", (F.col("_foff") + pos + 1).cast("long"))
                .drop("_file", "_start", "_m", "_m0", "_off", "_foff"))


def write_flow_csv(flows: DataFrame, path: str) -> None:
    """Write flows as headed CSV with the capture headers (the label as Label)."""
    cols = [F.col(f).alias(h) for f, h in zip(FEATURES, FEATURE_HEADERS)]
    headed_csv(flows.select(*cols, F.col("label").alias(LABEL_HEADER)).write).csv(path)
