"""Gaussian naive Bayes, fitted with one grouped aggregate.

Per class: the prior, the mean and the population variance of each
feature, all from ``groupBy(y)`` with partial aggregation.  The variance
over all rows, needed for the smoothing term, follows exactly from the class
statistics (law of total variance), so no second pass is needed.  Scoring is
a single JVM expression: the log-odds of the two joint log-likelihoods,
passed through a sigmoid so it cannot underflow.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class NaiveBayesModel:
    features: list[str]
    classes: list[int]
    prior: np.ndarray      # (c,)
    mean: np.ndarray       # (c, d)
    var: np.ndarray        # (c, d), smoothing included
    var_smoothing: float

    def joint_log_likelihood(self, c: int) -> Column:
        """log prior_c - 1/2 sum_f [log(2 pi var_cf) + (x_f - mean_cf)^2 / var_cf]."""
        k = self.classes.index(c)
        const = math.log(self.prior[k]) - 0.5 * float(np.sum(np.log(2.0 * np.pi * self.var[k])))
        terms = [F.pow(F.col(f) - F.lit(float(self.mean[k, i])), 2) / F.lit(float(self.var[k, i]))
                 for i, f in enumerate(self.features)]
        return F.lit(const) - F.lit(0.5) * sum(terms[1:], terms[0])

    def probability(self) -> Column:
        """P(y = 1 | x) = 1 / (1 + exp(jll_0 - jll_1))."""
        if self.classes == [1]:
            return F.lit(1.0)
        if self.classes == [0]:
            return F.lit(0.0)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(self.joint_log_likelihood(0) - self.joint_log_likelihood(1)))

    def _array_jll(self, x: Column, c: int) -> Column:
        k = self.classes.index(c)
        const = math.log(self.prior[k]) - 0.5 * float(np.sum(np.log(2.0 * np.pi * self.var[k])))
        mean = F.array(*[F.lit(float(v)) for v in self.mean[k]])
        inv = F.array(*[F.lit(float(1.0 / v)) for v in self.var[k]])
        dev = F.zip_with(x, mean, lambda a, b: a - b)
        quad = F.zip_with(dev, inv, lambda a, b: a * a * b)
        return F.lit(const) - F.lit(0.5) * F.aggregate(quad, F.lit(0.0), lambda acc, v: acc + v)

    def probability_of_array(self, x: Column) -> Column:
        """P(y = 1 | x) for an array column holding the features in model order.

        Same value as ``probability``; the array form keeps generated code
        small when the features are themselves long expressions.
        """
        if self.classes == [1]:
            return F.lit(1.0)
        if self.classes == [0]:
            return F.lit(0.0)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(self._array_jll(x, 0) - self._array_jll(x, 1)))

    def transform(self, df: DataFrame, out: str = "p") -> DataFrame:
        return df.withColumn(out, self.probability())

    def params_table(self, spark: SparkSession) -> DataFrame:
        rows = [(c, f, float(self.prior[k]), float(self.mean[k, i]), float(self.var[k, i]))
                for k, c in enumerate(self.classes) for i, f in enumerate(self.features)]
        return spark.createDataFrame(rows, "y int, feature string, prior double, mean double, var double")

    def to_json(self) -> str:
        return json.dumps({"kind": "naive_bayes", "features": self.features, "classes": self.classes,
                           "prior": self.prior.tolist(), "mean": self.mean.tolist(),
                           "var": self.var.tolist(), "var_smoothing": self.var_smoothing})

    @staticmethod
    def from_json(text: str) -> "NaiveBayesModel":
        o = json.loads(text)
        return NaiveBayesModel(o["features"], o["classes"], np.array(o["prior"]), np.array(o["mean"]),
                               np.array(o["var"]), o["var_smoothing"])

    def save(self, path: str) -> None:
        from flowsieve.sources.files import write_text
        write_text(os.path.join(path, "naive_bayes.json"), self.to_json())

    @staticmethod
    def load(path: str) -> "NaiveBayesModel":
        from flowsieve.sources.files import read_text
        return NaiveBayesModel.from_json(read_text(os.path.join(path, "naive_bayes.json")))


def fit_naive_bayes(df: DataFrame, features: Sequence[str], y: str = "y",
                    var_smoothing: float = 1e-9) -> NaiveBayesModel:
    """Fit on clean double features; epsilon = var_smoothing x largest feature variance."""
    return fit_naive_bayes_grid(df, features, [var_smoothing], y)[0]


def fit_naive_bayes_grid(df: DataFrame, features: Sequence[str], smoothings: Sequence[float],
                         y: str = "y") -> list[NaiveBayesModel]:
    """A model for each of ``smoothings``, from one aggregate over the rows."""
    from flowsieve.operators.features import vector_moments

    features = list(features)
    rows = sorted(vector_moments(df, features, by=[y]), key=lambda r: r[0])
    if not rows:
        raise ValueError("cannot fit naive Bayes on an empty table")
    classes = [int(r[0]) for r in rows]
    n = np.array([r[1] for r in rows], dtype=np.float64)
    mean = np.array([r[2] for r in rows], dtype=np.float64)
    var = np.array([r[3] for r in rows], dtype=np.float64)
    total = n.sum()
    w = (n / total)[:, None]
    grand = (w * mean).sum(axis=0)
    var_all = (w * (var + (mean - grand) ** 2)).sum(axis=0)
    return [NaiveBayesModel(features, classes, n / total, mean, var + smoothing * float(var_all.max()), smoothing)
            for smoothing in smoothings]
