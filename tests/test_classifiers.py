"""The classifiers on made-up rows: gradients, penalties, calibration, shared forest parts and saves."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsieve.operators import classifiers

COLS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    """Malicious where a and b have the same sign, which no straight line tells apart."""
    x = np.random.default_rng(3).normal(size=(600, 3))
    y = (x[:, 0] * x[:, 1] > 0).astype(int)
    return spark.createDataFrame([(k, int(t), *map(float, v)) for k, (t, v) in enumerate(zip(y, x))],
                                 "flow_id long, y int, a double, b double, c double").coalesce(2).cache()


def right(scored):
    return scored.agg(F.avg(((F.col("p") >= 0.5).cast("int") == F.col("y")).cast("double"))).first()[0]


def test_svm_is_calibrated_on_rows_it_has_not_seen(rows):
    # With labels of pure chance, an SVM that overfits is sure of itself only if calibrated on its own rows.
    chance = rows.withColumn("y", (F.xxhash64("flow_id") % 2 == 0).cast("int"))
    unsure = classifiers.fit_classifier("svm_rbf", {"C": 100.0, "gamma": 5.0}, chance, COLS).score(chance)
    assert unsure.agg(F.avg(F.abs(F.col("p") - 0.5))).first()[0] < 0.15
    assert right(classifiers.fit_classifier("svm_rbf", {"C": 10.0, "gamma": "scale"}, rows, COLS).score(rows)) > 0.85
