"""Small text files on any file system Spark can write (local, HDFS, object stores).

Model metadata and run records are tiny, but they live in the shared
folder of the cluster, so they are written and read through Spark rather
than through local file calls.  A "file" is a folder holding one part file.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter, SparkSession


def _spark() -> SparkSession:
    spark = SparkSession.getActiveSession()
    if spark is None:
        raise RuntimeError("no active Spark session")
    return spark


def headed_csv(writer: DataFrameWriter) -> DataFrameWriter:
    """A CSV writer with a header that keeps white space around values, as labels depend on it."""
    return writer.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def write_text(path: str, text: str, spark: SparkSession | None = None) -> None:
    """Write ``text`` as the single part file of the folder ``path`` (which must not exist)."""
    spark = spark or _spark()
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)


def read_text(path: str, spark: SparkSession | None = None) -> str:
    """The text written by ``write_text``."""
    spark = spark or _spark()
    rows = spark.read.option("wholetext", True).text(path).collect()
    return "".join(r.value for r in rows)


def add_text(folder: str, text: str, spark: SparkSession | None = None) -> None:
    """Write ``text`` as a new file of ``folder``.  Spark moves it there when it is whole."""
    write_text(os.path.join(folder, f"text-{uuid.uuid4().hex[:12]}"), text, spark)


def added_texts(folder: str, spark: SparkSession | None = None) -> list[str]:
    """The texts that ``add_text`` wrote to ``folder``; none if there is no such folder.

    What a stopped write left is passed over, unless its text got there in part.
    """
    spark = spark or _spark()
    try:
        rows = spark.read.option("wholetext", True).text(os.path.join(folder, "text-*")).collect()
    except AnalysisException:
        return []
    return [row.value.rstrip("\n") for row in rows]
