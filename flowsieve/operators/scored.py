"""The scored set: deployed models' logged scores joined to labelled flows.

flow_scores holds one row per (flow, model, version) scoring event; replayed
batches repeat rows exactly and failed scorings log null.  Models that log
decision values instead of probabilities (``svm_rbf``) are min-max scaled
per model key over all of that key's non-null scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.columns import predicted_label, truth

KEY = ("model_name", "model_version")
DECISION_VALUE_MODELS = ("svm_rbf",)
MINMAX_MARGIN = 1e-9
MOST_KEYS = 10_000


def distinct_scores(scores: DataFrame) -> DataFrame:
    """One row per (model key, flow, score) with a non-null score."""
    return (scores.filter(F.col("score").isNotNull())
                  .select(*KEY, "flow_id", "score").distinct())


def per_key(table: DataFrame) -> DataFrame:
    """``table``, with one row per model key, ready to be joined to scores.

    Up to ``MOST_KEYS`` rows are broadcast, so the scores of a much used model
    stay spread over all tasks.
    """
    rows = table.limit(MOST_KEYS + 1).collect()
    if len(rows) > MOST_KEYS:
        return table
    return F.broadcast(table.sparkSession.createDataFrame(rows, table.schema))


def minmax_scale(scores: DataFrame, margin: float = MINMAX_MARGIN) -> DataFrame:
    """p_scaled = (s - min) / (max - min + margin) per model key."""
    ext = scores.groupBy(*KEY).agg(F.min("score").alias("_lo"), F.max("score").alias("_hi"))
    return (scores.join(per_key(ext), list(KEY))
                  .withColumn("p_scaled", (F.col("score") - F.col("_lo"))
                              / (F.col("_hi") - F.col("_lo") + F.lit(margin)))
                  .drop("_lo", "_hi"))


def probability(scores: DataFrame, decision_models: Sequence[str] = DECISION_VALUE_MODELS) -> DataFrame:
    """Add ``p``: the score, or its min-max scaling for decision-value models."""
    scaled = minmax_scale(scores)
    return scaled.withColumn(
        "p", F.when(F.col("model_name").isin(*decision_models), F.col("p_scaled")).otherwise(F.col("score"))
    ).drop("p_scaled")


def scored_set(scores: DataFrame, flows: DataFrame, flow_cols: Sequence[str] = ()) -> DataFrame:
    """Scored flows per model key: model key, flow_id, score, p, y, predicted and ``flow_cols``."""
    s = probability(distinct_scores(scores))
    f = flows.select("flow_id", truth("label").alias("y"), *flow_cols)
    return (s.join(f, "flow_id")
             .withColumn("predicted", predicted_label("p")))
