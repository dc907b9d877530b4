"""Feature statistics: standard scaler, Pearson correlations, correlation filter.

All statistics come from one or two distributed passes; only results whose
size is bounded by the number of features (d means, a d x d matrix) reach
the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType


def vector_moments(df: DataFrame, features: Sequence[str], by: Sequence[str] = ()) -> list:
    """Count, mean and population variance of the features, per group.

    One MLlib ``Summarizer`` aggregate over an assembled vector: a single
    compact aggregation buffer with partial aggregation, numerically stable
    (running means and centred second moments).  Returns rows of
    (group values..., n, mean array, population variance array).
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Summarizer

    vec = VectorAssembler(inputCols=list(features), outputCol="_v", handleInvalid="keep").transform(
        df.select(*by, *features))
    summary = Summarizer.metrics("count", "mean", "variance").summary(F.col("_v")).alias("_s")
    grouped = vec.groupBy(*by).agg(summary) if by else vec.agg(summary)
    out = []
    for r in grouped.collect():
        n = int(r["_s"]["count"])
        mean = r["_s"]["mean"].toArray()
        var = r["_s"]["variance"].toArray() * ((n - 1) / n if n > 1 else 0.0)
        out.append((*[r[b] for b in by], n, mean, np.clip(var, 0.0, None)))
    return out


def scaler_stats(df: DataFrame, features: Sequence[str]) -> tuple[np.ndarray, np.ndarray, int]:
    """Mean and population standard deviation of each feature, and the row count."""
    rows = vector_moments(df, features)
    if not rows or rows[0][0] == 0:
        d = len(features)
        return np.zeros(d), np.zeros(d), 0
    n, mean, var = rows[0]
    return mean, np.sqrt(var), n


def scale_of(std: np.ndarray) -> np.ndarray:
    """Divisor used when scaling: the std, or 1.0 for a constant column."""
    return np.where(std == 0.0, 1.0, std)


def scaler_table(spark, features: Sequence[str], mean: np.ndarray, std: np.ndarray) -> DataFrame:
    """The fitted scaler as rows: position, feature, mean, std, scale."""
    rows = [(i, f, float(mean[i]), float(std[i]), float(scale_of(std)[i]))
            for i, f in enumerate(features)]
    schema = "position int, feature string, mean double, std double, scale double"
    return spark.createDataFrame(rows, schema)


def scaled_columns(features: Sequence[str], mean: np.ndarray, std: np.ndarray) -> list:
    """(x - mean) / scale for each feature, as JVM expressions."""
    scale = scale_of(std)
    return [((F.col(f) - F.lit(float(mean[i]))) / F.lit(float(scale[i]))).alias(f)
            for i, f in enumerate(features)]


def centered_gram(df: DataFrame, features: Sequence[str], mean: np.ndarray) -> np.ndarray:
    """Sum over rows of (x - mean)(x - mean)^T, computed per partition."""
    return centered_grams(df, features, {0: mean}, F.lit(0))[0]


def centered_grams(df: DataFrame, features: Sequence[str], means: dict[int, np.ndarray],
                   key: Column) -> dict[int, np.ndarray]:
    """``centered_gram`` of each group of rows around its own means.

    Each task multiplies its centred blocks with NumPy and emits the d x d
    partial sums in long form; one small aggregate adds the partials.
    """
    d = len(features)
    cols = list(features)

    def partial(batches):
        grams = {}
        for pdf in batches:
            for group, rows in pdf.groupby("_key"):
                x = rows[cols].to_numpy(dtype=np.float64) - means[group]
                grams[group] = grams.get(group, 0.0) + x.T @ x
        i, j = np.indices((d, d))
        for group, gram in grams.items():
            yield pd.DataFrame({"key": np.int32(group), "i": i.ravel().astype(np.int32),
                                "j": j.ravel().astype(np.int32), "g": gram.ravel()})

    schema = StructType([StructField("key", IntegerType()), StructField("i", IntegerType()),
                         StructField("j", IntegerType()), StructField("g", DoubleType())])
    sums = (df.select(key.cast("int").alias("_key"), *cols).mapInPandas(partial, schema)
              .groupBy("key", "i", "j").agg(F.sum("g").alias("g")).collect())
    out = {group: np.zeros((d, d)) for group in means}
    for r in sums:
        out[r["key"]][r["i"], r["j"]] = r["g"]
    return out


@dataclass(frozen=True)
class Moments:
    """Row count, feature means and centred cross products of some rows."""
    n: int
    mean: np.ndarray
    gram: np.ndarray

    @property
    def std(self) -> np.ndarray:
        return np.sqrt(np.diag(self.gram) / max(self.n, 1))


def moments_by(df: DataFrame, features: Sequence[str], key: str) -> dict[int, Moments]:
    """The moments of each group of an integer ``key``, from two passes over all rows."""
    rows = vector_moments(df, features, [key])
    grams = centered_grams(df, features, {group: mean for group, _, mean, _ in rows}, F.col(key))
    return {group: Moments(n, mean, grams[group]) for group, n, mean, _ in rows}


def combined_moments(parts: Sequence[Moments]) -> Moments:
    """The moments of all rows of ``parts`` together."""
    n, base = sum(p.n for p in parts), parts[0].mean
    # Differences to one of the means keep the mean of a constant column exact.
    mean = base + sum(p.n * (p.mean - base) for p in parts) / n
    return Moments(n, mean, sum(p.gram + p.n * np.outer(p.mean - mean, p.mean - mean) for p in parts))


def correlation(df: DataFrame, features: Sequence[str], mean: np.ndarray | None = None) -> np.ndarray:
    """Pearson correlation matrix; 0 wherever a column is constant.

    Pass the column means when already known to save a pass.
    """
    if mean is None:
        mean, _, _ = scaler_stats(df, features)
    return correlation_of(centered_gram(df, features, mean))


def correlation_of(gram: np.ndarray) -> np.ndarray:
    """Pearson correlations from centred cross products."""
    diag = np.sqrt(np.clip(np.diag(gram), 0.0, None))
    with np.errstate(divide="ignore", invalid="ignore"):
        r = gram / np.outer(diag, diag)
    r = np.nan_to_num(r, nan=0.0, posinf=0.0, neginf=0.0)
    r[(diag == 0.0)[:, None] | (diag == 0.0)[None, :]] = 0.0
    return np.clip(r, -1.0, 1.0)


def correlation_pairs(spark, features: Sequence[str], r: np.ndarray) -> DataFrame:
    """Ordered pairs (a, b), a != b, with their correlation."""
    rows = [(a, b, float(r[i, j])) for i, a in enumerate(features)
            for j, b in enumerate(features) if i != j]
    return spark.createDataFrame(rows, "a string, b string, r double")


def greedy_keep(r: np.ndarray, threshold: float = 0.95) -> np.ndarray:
    """Walk columns in order; drop one whose |r| > threshold with an earlier kept one.

    A dropped column eliminates nothing, so with a~b and b~c but not a~c,
    both a and c stay.
    """
    d = r.shape[0]
    a = np.abs(r)
    keep = np.ones(d, dtype=bool)
    for j in range(d):
        earlier_kept = keep[:j]
        if earlier_kept.any() and (a[:j, j][earlier_kept] > threshold).any():
            keep[j] = False
    return keep


def correlation_filter(df: DataFrame, features: Sequence[str], threshold: float = 0.95,
                       mean: np.ndarray | None = None) -> list[str]:
    """Names of the features the correlation filter keeps, in order."""
    keep = greedy_keep(correlation(df, features, mean), threshold)
    return [f for f, k in zip(features, keep) if k]
