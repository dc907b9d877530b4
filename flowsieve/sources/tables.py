"""Parquet table access.

Every job reads its tables from one folder holding ``<name>.parquet``.
Selecting columns right after the read lets Spark prune the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.columns import clean_features, truth
from flowsieve.schema import FEATURES, validate_features


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the data folder."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def flow_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled capture flows, one row per finished flow."""
    return read_table(spark, data_dir, "flow_records")


def stage_flows(flows: DataFrame, features: tuple[str, ...] = FEATURES,
                keep: tuple[str, ...] = (), float32: bool = False) -> DataFrame:
    """Validate and clean a flow table for training or scoring.

    Output: ``flow_id``, ``y`` (truth; null without labels), the cleaned features as double and
    any extra ``keep`` columns.  With ``float32`` the features are first
    narrowed to single precision (large counts lose their last digits), as
    a memory-saving training option.  A missing feature fails before any
    action.
    """
    validate_features(flows.columns, features)
    cleaned = clean_features(features)
    y = truth("label") if "label" in flows.columns else F.lit(None).cast("int")
    if float32:
        cleaned = [c.cast("float").cast("double").alias(f) for c, f in zip(cleaned, features)]
    return flows.select(F.col("flow_id"), y.alias("y"), *cleaned, *keep)


def unused(columns: list[str], name: str) -> str:
    """``name``, with underscores in front until no column has it (Spark ignores case)."""
    taken = {column.lower() for column in columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
