"""Classifiers behind one interface: fit on (y, feature columns), score to ``p``.

* naive Bayes: closed form from one grouped aggregate (own code, exact).
* decision tree: MLlib's estimator.
* random forest: trees whose tops are grown by all tasks, and each part below by one (own code).
* multilayer perceptron: distributed gradients with an L2 penalty (own code).
* RBF SVM: random Fourier features, MLlib ``LinearSVC``, then Platt scaling
  with MLlib ``LogisticRegression`` on the margins of rows held out from the SVM.
* k nearest neighbours: the training rows are indexed in blocks that tasks
  read as needed; p is the (optionally 1/distance weighted) vote.

Every model scores a DataFrame lazily and can be saved and loaded.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import (DecisionTreeClassificationModel, DecisionTreeClassifier,
                                       LinearSVC, LinearSVCModel, LogisticRegression,
                                       LogisticRegressionModel)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from flowsieve.operators.forest import BinnedRows, Forest, bin_rows, fit_forest, score_forest
from flowsieve.operators.naive_bayes import NaiveBayesModel, fit_naive_bayes
from flowsieve.operators.neighbors import BlockIndex, index_rows, nearest_in_index
from flowsieve.operators.perceptron import Perceptron, fit_perceptrons
from flowsieve.sources.files import read_text, write_text
from flowsieve.sources.tables import unused

MLLIB_DEPTH_CAP = 30
# Node statistics gathered per pass when growing deep trees; with node-id
# caching this cuts the passes over the data for fully grown trees.
TREE_MEMORY_MB = 1024
MLLIB_CLASSES = {
    "decision_tree": DecisionTreeClassificationModel,
}


def _assemble(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="_v", handleInvalid="keep").transform(df)


def assembled_rows(train: DataFrame, features: Sequence[str]) -> DataFrame:
    """Feature vectors and truth, as MLlib's estimators read them."""
    return _assemble(train, features).select("_v", F.col("y").cast("double").alias("_y"))


def _depth(value) -> int:
    """Unlimited depth (None) and depths beyond MLlib's cap map to the cap."""
    return MLLIB_DEPTH_CAP if value is None else min(int(value), MLLIB_DEPTH_CAP)


class NaiveBayesClassifier:
    kind = "naive_bayes"

    def __init__(self, model: NaiveBayesModel):
        self.model = model

    def score(self, df: DataFrame) -> DataFrame:
        return self.model.transform(df, "p")

    def save(self, path: str) -> None:
        self.model.save(path)

    @staticmethod
    def load(spark: SparkSession, path: str, meta: dict) -> "NaiveBayesClassifier":
        return NaiveBayesClassifier(NaiveBayesModel.load(path))


class MLlibClassifier:
    """A fitted MLlib classification model over assembled feature columns."""

    def __init__(self, kind: str, model, features: Sequence[str]):
        self.kind, self.model, self.features = kind, model, list(features)

    def score(self, df: DataFrame) -> DataFrame:
        scored = self.model.transform(_assemble(df, self.features))
        return scored.withColumn("p", vector_to_array("probability")[1]).drop(
            "_v", "rawPrediction", "probability", "prediction")

    def save(self, path: str) -> None:
        self.model.write().save(os.path.join(path, "mllib"))

    @staticmethod
    def load(spark: SparkSession, path: str, meta: dict) -> "MLlibClassifier":
        model = MLLIB_CLASSES[meta["kind"]].load(os.path.join(path, "mllib"))
        return MLlibClassifier(meta["kind"], model, meta["kept"])


class PerceptronClassifier:
    """A multilayer perceptron over feature columns."""

    kind = "mlp"

    def __init__(self, features: Sequence[str], network: Perceptron, weights: np.ndarray):
        self.features, self.network, self.weights = list(features), network, weights

    def score(self, df: DataFrame) -> DataFrame:
        cols, network, weights = self.features, self.network, self.weights
        keep = [c for c in df.columns if c not in cols and c != "p"]
        schema = StructType([*(df.schema[c] for c in keep), StructField("p", DoubleType())])

        def chances(batches):
            for pdf in batches:
                odds = network.odds(weights, pdf[cols].to_numpy(np.float64))[-1][:, 0]
                yield pdf[keep].assign(p=1 / (1 + np.exp(-np.clip(odds, -500, 500))))

        return df.mapInPandas(chances, schema)

    def save(self, path: str) -> None:
        write_text(os.path.join(path, "perceptron.json"), json.dumps(
            {"sizes": self.network.sizes[:-1], "weights": self.weights.tolist()}))

    @staticmethod
    def load(spark: SparkSession, path: str, meta: dict) -> "PerceptronClassifier":
        saved = json.loads(read_text(os.path.join(path, "perceptron.json"), spark))
        return PerceptronClassifier(meta["kept"], Perceptron(saved["sizes"]), np.array(saved["weights"]))


class ForestPart:
    """Some trees of a forest over feature columns."""

    kind = "random_forest"

    def __init__(self, model: Forest, features: Sequence[str]):
        self.model, self.features = model, list(features)

    def score(self, df: DataFrame) -> DataFrame:
        return score_forest(df.drop("p"), self.model, self.features)

    def save(self, path: str) -> None:
        self.model.save(path, SparkSession.active())

    @staticmethod
    def load(spark: SparkSession, path: str, meta: dict) -> "ForestPart":
        return ForestPart(Forest.load(path, spark), meta["kept"])


#: A forest is grown in parts of so many trees, so that a smaller one is the first part of a larger one.
FOREST_PART = 100


class ForestClassifier:
    """A forest whose parts vote by their numbers of trees."""

    kind = "random_forest"

    def __init__(self, parts: list[ForestPart]):
        self.parts = parts

    def importances(self) -> np.ndarray:
        """Impurity importance of each feature, over all trees."""
        trees = [part.model.getNumTrees for part in self.parts]
        return np.average([part.model.featureImportances for part in self.parts], axis=0, weights=trees)

    def score(self, df: DataFrame) -> DataFrame:
        votes, trees = [unused(df.columns, f"part{k}") for k in range(len(self.parts))], 0
        for part, vote in zip(self.parts, votes):
            df = part.score(df).withColumnRenamed("p", vote)
            trees += part.model.getNumTrees
        mean = sum(F.col(vote) * part.model.getNumTrees for part, vote in zip(self.parts, votes)) / trees
        return df.withColumn("p", mean).drop(*votes)

    def save(self, path: str) -> None:
        for k, part in enumerate(self.parts):
            part.save(os.path.join(path, f"part{k}"))

    @staticmethod
    def load(spark: SparkSession, path: str, meta: dict) -> "ForestClassifier":
        return ForestClassifier([ForestPart.load(spark, os.path.join(path, f"part{k}"), meta)
                                 for k in range(len(forest_parts(meta["params"])))])


def forest_parts(params: dict) -> list[dict]:
    """The parameters of each part of a forest; ``part`` is its number."""
    trees = int(params.get("n_estimators", 100))
    return [params | {"n_estimators": min(FOREST_PART, trees - k), "part": k // FOREST_PART} for k in range(0, trees, FOREST_PART)]


class SvmRbfClassifier:
    """RBF kernel approximated by random Fourier features, linear SVM, Platt scaling."""

    kind = "svm_rbf"

    def __init__(self, features, w, b, svm: LinearSVCModel, platt: LogisticRegressionModel):
        self.features, self.w, self.b, self.svm, self.platt = list(features), w, b, svm, platt

    def _fourier(self, df: DataFrame) -> DataFrame:
        cols, w, b = self.features, self.w, self.b
        scale = np.sqrt(2.0 / w.shape[0])
        keep = [c for c in df.columns if c not in cols]
        schema = StructType([f for f in df.schema.fields if f.name in keep]
                            + [StructField("_z", ArrayType(DoubleType()))])

        def project(batches):
            for pdf in batches:
                z = scale * np.cos(pdf[cols].to_numpy(np.float64) @ w.T + b)
                out = pdf[keep].copy()
                out["_z"] = list(z)
                yield out

        return df.mapInPandas(project, schema).withColumn("_v", array_to_vector("_z")).drop("_z")

    def _margin(self, df: DataFrame) -> DataFrame:
        m = self.svm.transform(self._fourier(df))
        m = m.withColumn("_m", vector_to_array("rawPrediction")[1]).drop("_v", "rawPrediction", "prediction")
        return m.withColumn("_mv", array_to_vector(F.array("_m")))

    def score(self, df: DataFrame) -> DataFrame:
        scored = self.platt.transform(self._margin(df))
        return scored.withColumn("p", vector_to_array("probability")[1]).drop(
            "_m", "_mv", "rawPrediction", "probability", "prediction")

    def save(self, path: str) -> None:
        write_text(os.path.join(path, "fourier.json"), json.dumps({"w": self.w.tolist(), "b": self.b.tolist()}))
        self.svm.write().save(os.path.join(path, "svm"))
        self.platt.write().save(os.path.join(path, "platt"))

    @staticmethod
    def load(spark: SparkSession, path: str, meta: dict) -> "SvmRbfClassifier":
        fourier = json.loads(read_text(os.path.join(path, "fourier.json"), spark))
        return SvmRbfClassifier(meta["kept"], np.array(fourier["w"]), np.array(fourier["b"]),
                                LinearSVCModel.load(os.path.join(path, "svm")),
                                LogisticRegressionModel.load(os.path.join(path, "platt")))


class KnnClassifier:
    """Neighbour vote over an index of training rows (kept as a DataFrame)."""

    kind = "knn"

    def __init__(self, index: DataFrame, features: Sequence[str], k: int, weights: str):
        self.index, self.features, self.k, self.weights = index, list(features), int(k), weights
        self._blocks: BlockIndex | None = None

    def neighbours(self, df: DataFrame) -> DataFrame:
        """``df`` with the ``distances`` and ``labels`` of the k nearest training rows."""
        self._blocks = self._blocks or index_rows(self.index, self.features, more=["y"])
        return nearest_in_index(df, self._blocks, self.k, "y")

    @staticmethod
    def vote(k: int, weights: str) -> Column:
        """p of a row from its first k ``distances`` and ``labels``.

        Distance weights are 1/d; when some neighbours are at distance 0,
        they take all the weight.
        """
        near, labels = F.slice("distances", 1, k), F.slice("labels", 1, k)
        if weights == "distance":
            share = F.transform(near, lambda d: F.when(F.get("distances", F.lit(0)) == 0, (d == 0).cast("double"))
                                .otherwise(F.lit(1.0) / d))
        else:
            share = F.transform(near, lambda d: F.lit(1.0))
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
        return total(F.zip_with(share, labels, lambda w, y: w * y)) / total(share)

    def score(self, df: DataFrame) -> DataFrame:
        return self.neighbours(df).withColumn("p", self.vote(self.k, self.weights)).drop("distances", "labels")

    def save(self, path: str) -> None:
        self.index.write.parquet(os.path.join(path, "index"))

    @staticmethod
    def load(spark: SparkSession, path: str, meta: dict) -> "KnnClassifier":
        p = meta["params"]
        return KnnClassifier(spark.read.parquet(os.path.join(path, "index")), meta["kept"],
                             int(p["n_neighbors"]), p["weights"])


LOADERS = {"naive_bayes": NaiveBayesClassifier.load, "decision_tree": MLlibClassifier.load,
           "random_forest": ForestClassifier.load, "mlp": PerceptronClassifier.load,
           "svm_rbf": SvmRbfClassifier.load, "knn": KnnClassifier.load}


def fit_classifier(kind: str, params: dict, train: DataFrame, features: Sequence[str], seed: int = 7):
    """Fit one classifier on (y, features) rows."""
    features = list(features)
    if kind == "naive_bayes":
        return NaiveBayesClassifier(fit_naive_bayes(train, features, var_smoothing=float(params["var_smoothing"])))
    if kind == "knn":
        return KnnClassifier(train.select("flow_id", "y", *features), features, int(params["n_neighbors"]),
                             params["weights"])
    if kind == "decision_tree":
        est = DecisionTreeClassifier(featuresCol="_v", labelCol="_y", impurity="gini",
                                     maxDepth=_depth(params.get("max_depth")),
                                     minInstancesPerNode=int(params.get("min_samples_leaf", 1)), maxBins=64,
                                     cacheNodeIds=True, maxMemoryInMB=TREE_MEMORY_MB, seed=seed)
        return MLlibClassifier(kind, est.fit(assembled_rows(train, features)), features)
    if kind == "random_forest":
        rows = bin_rows(train, features)
        return ForestClassifier([fit_forest_part(part, rows, train.sparkSession, features, seed) for part in forest_parts(params)])
    if kind == "mlp":
        return fit_perceptron_grid([params], train, features, seed)[0]
    if kind == "svm_rbf":
        return _fit_svm(params, train, features, seed)
    raise ValueError(f"unknown classifier {kind!r}")


def fit_perceptron_grid(grid: Sequence[dict], train: DataFrame, features: Sequence[str], seed: int) -> list[PerceptronClassifier]:
    """A perceptron for each of ``grid``, fitted together."""
    settings = [(params.get("hidden_layer_sizes", [64]), float(params.get("alpha", 1e-4))) for params in grid]
    steps = max(int(params.get("max_iter", 80)) for params in grid)
    return [PerceptronClassifier(features, *fit) for fit in fit_perceptrons(train, features, settings, steps, seed=seed)]


def fit_forest_part(params: dict, rows: BinnedRows, spark: SparkSession, features: Sequence[str], seed: int,
                    lasting: bool = True) -> ForestPart:
    """One of the ``forest_parts``, fitted on binned rows; each part draws its own trees.  For ``lasting`` see ``run_dir``."""
    return ForestPart(fit_forest(rows, spark, params["n_estimators"], _depth(params.get("max_depth")),
                                 int(params.get("min_samples_leaf", 1)), seed + 1000 * params["part"], lasting), features)


def _fit_svm(params: dict, train: DataFrame, features: list[str], seed: int) -> SvmRbfClassifier:
    d = len(features)
    gamma = params.get("gamma", "scale")
    if gamma == "scale":
        # 1 / (d * variance of all feature values), from one aggregate.
        row = train.select(F.explode(F.array(*[F.col(c) for c in features])).alias("v")).agg(
            F.var_pop("v").alias("var")).first()
        var = row["var"] or 1.0
        gamma = 1.0 / (d * var) if var > 0 else 1.0
    gamma = float(gamma)
    n_components = int(params.get("n_components", 256))
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, np.sqrt(2.0 * gamma), size=(n_components, d))
    b = rng.uniform(0.0, 2.0 * np.pi, size=n_components)
    shell = SvmRbfClassifier(features, w, b, None, None)
    # A fifth of the rows, by a hash of their values, calibrates the margins of an SVM that has not seen them.
    held_out = F.pmod(F.xxhash64(*features), F.lit(5)) == 0
    rows = train.select("y", *features)
    z = shell._fourier(rows.filter(~held_out)).withColumn("_y", F.col("y").cast("double"))
    n = rows.filter(~held_out).count()
    c = float(params.get("C", 1.0))
    svm = LinearSVC(featuresCol="_v", labelCol="_y", regParam=1.0 / (c * max(n, 1)), maxIter=100).fit(z)
    shell.svm = svm
    margins = shell._margin(rows.filter(held_out)).withColumn("_y", F.col("y").cast("double"))
    platt = LogisticRegression(featuresCol="_mv", labelCol="_y", maxIter=100).fit(margins)
    shell.platt = platt
    return shell
