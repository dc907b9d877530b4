"""Attach refitted preprocessing to externally fitted classifiers and compare them.

An external model is an already fitted MLlib classification model that
expects its own list of scaled feature columns, delivered without a fitted
scaler.  Repairing it fits a standard scaler for exactly those columns on
our training rows and puts it in front of the model; the model itself is
not refitted.  A model that needs absent columns, or that fails on a
five-row trial, is skipped with its reason.  Comparison scores each repaired
model on one labelled table and evaluates all of them in one pass; a model
that fails to score is reported and the others go on.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.columns import ratio
from flowsieve.operators import evaluation as E
from flowsieve.operators import features as FT
from flowsieve.operators.classifiers import _assemble
from flowsieve.operators.scored import MINMAX_MARGIN

TRIAL_ROWS = 5


@dataclass
class ExternalModel:
    name: str
    model: object              # a fitted MLlib model with a features column named "_v"
    features: list[str]        # columns it expects, in order


@dataclass
class RepairedModel:
    name: str
    model: object
    features: list[str]
    prep: object = None
    mean: object = None
    std: object = None

    def score(self, df: DataFrame) -> DataFrame:
        """``p``: the probability of class 1, or the min-max scaled decision value."""
        scaled = df.select("flow_id", "y", *FT.scaled_columns(self.features, self.mean, self.std))
        out = self.model.transform(_assemble(scaled, self.features))
        if "probability" in out.columns:
            return out.select("flow_id", "y", vector_to_array("probability")[1].alias("p"))
        raw = out.select("flow_id", "y", vector_to_array("rawPrediction")[1].alias("s"))
        ext = raw.agg(F.min("s").alias("_lo"), F.max("s").alias("_hi"), F.lit(1).alias("_one"))
        return (raw.withColumn("_one", F.lit(1)).join(ext, "_one")
                   .select("flow_id", "y", ((F.col("s") - F.col("_lo"))
                                            / (F.col("_hi") - F.col("_lo") + F.lit(MINMAX_MARGIN))).alias("p")))


def refit_preprocessing(models: Sequence[ExternalModel], train: DataFrame
                        ) -> tuple[list[RepairedModel], list[tuple]]:
    """(repaired models, report rows of (name, status, missing, detail))."""
    repaired, report = [], []
    for m in models:
        missing = [c for c in m.features if c not in train.columns]
        if missing:
            report.append((m.name, "missing_columns", missing, None))
            continue
        mean, std, _ = FT.scaler_stats(train, m.features)
        r = RepairedModel(m.name, m.model, list(m.features), None, mean, std)
        try:
            r.score(train.limit(TRIAL_ROWS)).collect()
        except Exception as exc:
            report.append((m.name, "trial_failed", [], type(exc).__name__))
            continue
        repaired.append(r)
        report.append((m.name, "ok", [], None))
    return repaired, report


def report_frame(spark: SparkSession, report: list[tuple]) -> DataFrame:
    return spark.createDataFrame(report, "model string, status string, missing array<string>, detail string")


def compare(models: Sequence[RepairedModel], labelled: DataFrame) -> tuple[DataFrame | None, list[tuple]]:
    """AUC, accuracy at 0.5, tp, fp, fn per model; failures are returned separately."""
    scored, failed = None, []
    for m in models:
        try:
            part = m.score(labelled).withColumn("model", F.lit(m.name))
            part.limit(1).collect()
        except Exception as exc:
            failed.append((m.name, type(exc).__name__))
            continue
        scored = part if scored is None else scored.unionByName(part)
    if scored is None:
        return None, failed
    table = E.metrics(scored, ["model"]).select(
        "model", "n", "auc", ratio(F.col("tp") + F.col("tn"), F.col("n")).alias("accuracy"), "tp", "fp", "fn")
    return table, failed
